-- needs: stg_client_events, fct_reconciliation
select 'client_intents' as line, count(*) as tx_count,
    round(coalesce(sum(cast(intent_value as decimal(28,8))), 0), 2)::double as amount
from stg_client_events where event_name = 'purchase_intent'
union all
select s, count(f.tx_id), round(coalesce(sum(cast(f.server_amount as decimal(28,8))), 0), 2)::double
from (values ('confirmed_revenue'), ('intent_but_failed'), ('unattributed_server_tx'), ('failed_unattributed')) v(s)
left join fct_reconciliation f on f.reconciliation_status = v.s
group by s
union all
select 'settled_revenue', count(*), round(coalesce(sum(cast(server_amount as decimal(28,8))), 0), 2)::double
from fct_reconciliation where status = 'completed'
