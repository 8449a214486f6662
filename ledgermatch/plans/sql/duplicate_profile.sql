with v as (
    select event_name, event_id, count(*) as n from client_events
    group by event_name, event_id, "timestamp", user_id, properties
),
k as (select event_name, event_id, sum(n) as copies, count(*) as versions from v group by event_name, event_id),
a as (
    select event_name, sum(copies)::bigint as "rows", count(*) as distinct_keys,
        count(*) filter (where copies > 1) as duplicated_keys,
        count(*) filter (where copies > 1 and versions = 1) as identical_keys
    from k group by event_name
)
select event_name, "rows", distinct_keys, duplicated_keys, "rows" - distinct_keys as surplus_rows, identical_keys,
    duplicated_keys - identical_keys as conflicting_keys,
    ((20000 * ("rows" - distinct_keys) + distinct_keys) // (2 * distinct_keys)) / 10000.0 as inflation
from a
