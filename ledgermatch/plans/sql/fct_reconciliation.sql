-- needs: stg_server_logs, stg_client_events
select s.tx_id, s.tx_timestamp, s.user_id, s.status, s.amount as server_amount, s.ext_id,
    i.event_id, i.event_timestamp as client_timestamp, i.intent_value, i.product_id,
    case when s.ext_id is not null and s.status = 'completed' then 'confirmed_revenue'
         when s.ext_id is not null and s.status = 'failed' then 'intent_but_failed'
         when s.ext_id is null and s.status = 'completed' then 'unattributed_server_tx'
         when s.ext_id is null and s.status = 'failed' then 'failed_unattributed' end as reconciliation_status,
    round(cast(s.amount as decimal(28,8)) - coalesce(cast(i.intent_value as decimal(28,8)), 0), 2)::double as amount_delta,
    s.tx_timestamp >= i.event_timestamp as server_after_client,
    datediff('minute', date_trunc('minute', i.event_timestamp), date_trunc('minute', s.tx_timestamp))::bigint as lag_minutes,
    cast(s.tx_timestamp as date) as report_date
from stg_server_logs s
left join (select * from stg_client_events where event_name = 'purchase_intent') i on s.ext_id = i.event_id
