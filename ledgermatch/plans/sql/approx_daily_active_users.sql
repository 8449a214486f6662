-- needs: stg_client_events, stg_server_logs
with c as (select cast(event_timestamp as date) as activity_date, count(distinct user_id) as n from stg_client_events group by 1),
s as (select cast(tx_timestamp as date) as activity_date, count(distinct user_id) as n from stg_server_logs group by 1)
select coalesce(c.activity_date, s.activity_date) as activity_date,
    coalesce(c.n, 0)::double as client_users, coalesce(s.n, 0)::double as payers
from c full join s on c.activity_date = s.activity_date
