with c as (
    select event_id as k, count(*) as n from client_events where event_id is not null
    group by event_id, "timestamp", user_id, event_name, properties
),
s as (
    select tx_id as k, count(*) as n from server_logs where tx_id is not null
    group by tx_id, "timestamp", user_id, status, amount, meta
)
select 'client_events' as feed, k as record_id, sum(n)::bigint as copies, count(*) as versions from c group by k having sum(n) > 1
union all
select 'server_logs', k, sum(n)::bigint, count(*) from s group by k having sum(n) > 1
