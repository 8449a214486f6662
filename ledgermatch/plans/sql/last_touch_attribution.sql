-- needs: stg_server_logs, stg_client_events
-- For every completed payment, the payer's latest touch up to that moment.
with touches as (
    select user_id, event_timestamp, min(traffic_source) as traffic_source
    from stg_client_events where traffic_source is not null group by all
)
select p.tx_id, p.user_id, p.amount, t.event_timestamp as touch_at, t.traffic_source, s.channel_type, s.is_paid
from (select * from stg_server_logs where status = 'completed') p
asof left join touches t on p.user_id = t.user_id and p.tx_timestamp >= t.event_timestamp
left join traffic_sources s on t.traffic_source = s.traffic_source
