-- needs: fct_reconciliation, dim_users
with c as (
    select u.user_id, t.channel_type from dim_users u left join traffic_sources t on u.primary_traffic_source = t.traffic_source
)
select c.channel_type, count(distinct f.user_id) as payers, count(*) as tx_count,
    round(coalesce(sum(cast(f.server_amount as decimal(28,8))) filter (where f.reconciliation_status = 'confirmed_revenue'), 0), 2)::double as confirmed_revenue,
    round(coalesce(sum(cast(f.intent_value as decimal(28,8))) filter (where f.reconciliation_status = 'intent_but_failed'), 0), 2)::double as failed_intent_value,
    round(coalesce(sum(cast(f.server_amount as decimal(28,8))) filter (where f.reconciliation_status = 'unattributed_server_tx'), 0), 2)::double as unattributed_revenue
from fct_reconciliation f left join c on f.user_id = c.user_id
group by c.channel_type
