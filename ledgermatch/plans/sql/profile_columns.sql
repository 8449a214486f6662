-- needs: stg_client_events, stg_server_logs
with c as (
    select 'stg_client_events' as table_name, column_name, k, n, t, s from (
        select unnest([
            {'column_name': 'event_id', 'k': event_id, 'n': null::double, 't': null::timestamp, 's': event_id},
            {'column_name': 'event_timestamp', 'k': cast(event_timestamp as varchar), 'n': null::double, 't': event_timestamp, 's': null::varchar},
            {'column_name': 'user_id', 'k': user_id, 'n': null::double, 't': null::timestamp, 's': user_id},
            {'column_name': 'event_name', 'k': event_name, 'n': null::double, 't': null::timestamp, 's': event_name},
            {'column_name': 'url', 'k': url, 'n': null::double, 't': null::timestamp, 's': url},
            {'column_name': 'traffic_source', 'k': traffic_source, 'n': null::double, 't': null::timestamp, 's': traffic_source},
            {'column_name': 'product_id', 'k': product_id, 'n': null::double, 't': null::timestamp, 's': product_id},
            {'column_name': 'intent_value', 'k': cast(intent_value as varchar), 'n': intent_value, 't': null::timestamp, 's': null::varchar}
        ], recursive := true) from stg_client_events
    )
    union all
    select 'stg_server_logs', column_name, k, n, t, s from (
        select unnest([
            {'column_name': 'tx_id', 'k': tx_id, 'n': null::double, 't': null::timestamp, 's': tx_id},
            {'column_name': 'tx_timestamp', 'k': cast(tx_timestamp as varchar), 'n': null::double, 't': tx_timestamp, 's': null::varchar},
            {'column_name': 'user_id', 'k': user_id, 'n': null::double, 't': null::timestamp, 's': user_id},
            {'column_name': 'status', 'k': status, 'n': null::double, 't': null::timestamp, 's': status},
            {'column_name': 'amount', 'k': cast(amount as varchar), 'n': amount, 't': null::timestamp, 's': null::varchar},
            {'column_name': 'ext_id', 'k': ext_id, 'n': null::double, 't': null::timestamp, 's': ext_id}
        ], recursive := true) from stg_server_logs
    )
)
select table_name, column_name, count(*) as "rows", count(*) filter (where k is null) as nulls,
    count(distinct k) as distinct_values,
    coalesce(regexp_replace(regexp_replace(cast(cast(cast(min(n) as varchar) as decimal(38, 18)) as varchar), '(\.\d*?)0+$', '\1'), '\.$', ''),
             cast(min(t) as varchar), min(s)) as min_value,
    coalesce(regexp_replace(regexp_replace(cast(cast(cast(max(n) as varchar) as decimal(38, 18)) as varchar), '(\.\d*?)0+$', '\1'), '\.$', ''),
             cast(max(t) as varchar), max(s)) as max_value
from c group by table_name, column_name
