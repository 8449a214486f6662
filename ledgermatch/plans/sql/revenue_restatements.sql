-- needs: server_checked, client_checked, fct_revenue_summary
-- The summary rebuilt for every day from what had been received when it closed, next to the final one.
with days as (
    select distinct cast(tx_timestamp as date) as day, timezone('UTC', cast(tx_timestamp as date) + interval 30 hour) as closed
    from server_checked where reject_reason is null
), payments as (
    select distinct on (day, tx_id) * from days join server_checked on received_at < closed where reject_reason is null
    order by day, tx_id, received_at desc, batch_file desc, tx_timestamp desc nulls last, user_id desc nulls last, status desc nulls last, amount desc nulls last, ext_id desc nulls last
), events as (
    select distinct on (day, event_id) day, event_id, event_name, intent_value from days join client_checked on received_at < closed where reject_reason is null
    order by day, event_id, received_at desc, batch_file desc, event_timestamp desc nulls last, user_id desc nulls last, event_name desc nulls last,
        url desc nulls last, traffic_source desc nulls last, product_id desc nulls last, intent_value desc nulls last
), facts as (
    select p.day, amount, intent_value,
        case when status in ('completed', 'failed') then
            case when ext_id is not null then if(status = 'completed', 'confirmed_revenue', 'intent_but_failed')
                 else if(status = 'completed', 'unattributed_server_tx', 'failed_unattributed') end end as reconciliation_status
    from payments p left join events e on e.day = p.day and e.event_id = p.ext_id and e.event_name = 'purchase_intent'
    where cast(tx_timestamp as date) = p.day
), reported as (
    select day as report_date, if(grouping(reconciliation_status) = 1, 'TOTAL', reconciliation_status) as reconciliation_status, count(*) as tx_count,
        round(sum(cast(amount as decimal(28,8))), 2)::double as server_revenue,
        round(coalesce(sum(cast(intent_value as decimal(28,8))), 0), 2)::double as client_declared_revenue
    from facts group by grouping sets ((day, reconciliation_status), (day))
)
select coalesce(r.report_date, f.report_date) as report_date, coalesce(r.reconciliation_status, f.reconciliation_status) as reconciliation_status,
    coalesce(r.tx_count, 0) as reported_tx_count, coalesce(f.tx_count, 0) as final_tx_count,
    coalesce(r.server_revenue, 0) as reported_server_revenue, coalesce(f.server_revenue, 0) as final_server_revenue,
    coalesce(r.client_declared_revenue, 0) as reported_client_declared_revenue, coalesce(f.client_declared_revenue, 0) as final_client_declared_revenue,
    round(coalesce(f.server_revenue, 0)::decimal(28,8) - coalesce(r.server_revenue, 0)::decimal(28,8), 2)::double as restated_revenue
from reported r full join fct_revenue_summary f
    on r.report_date = f.report_date and r.reconciliation_status is not distinct from f.reconciliation_status
