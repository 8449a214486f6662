-- Client events typed and flattened, with the first failed validation rule.
select
    event_id,
    case when regexp_full_match("timestamp", '(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2}(?:\.\d+)?)(Z|[+-]\d{2}:\d{2})') then
        try_cast(regexp_extract("timestamp", '^(\d{4}-\d{2}-\d{2})T', 1) || ' ' || regexp_extract("timestamp", 'T(\d{2}:\d{2}:\d{2}(?:\.\d+)?)', 1) as timestamp)
        - to_minutes(case when right("timestamp", 1) = 'Z' then 0
                          else (case when substr("timestamp", -6, 1) = '-' then -1 else 1 end)
                               * (try_cast(substr("timestamp", -5, 2) as int) * 60 + try_cast(substr("timestamp", -2, 2) as int)) end)
    end as event_timestamp,
    user_id,
    event_name,
    properties.url as url,
    properties."source" as traffic_source,
    properties.product_id as product_id,
    case when regexp_full_match(properties."value", '[+-]?\d+(\.\d+)?') then try_cast(properties."value" as double) end as intent_value,
    received_at,
    batch_file
from client_events
