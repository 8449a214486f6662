-- needs: fct_reconciliation
select report_date, reconciliation_status, count(*) as tx_count,
    round(sum(cast(server_amount as decimal(28,8))), 2)::double as server_revenue,
    round(coalesce(sum(cast(intent_value as decimal(28,8))), 0), 2)::double as client_declared_revenue,
    round(sum(cast(server_amount as decimal(28,8))) - coalesce(sum(cast(intent_value as decimal(28,8))), 0), 2)::double as revenue_delta
from fct_reconciliation group by report_date, reconciliation_status
union all
select report_date, 'TOTAL', count(*),
    round(sum(cast(server_amount as decimal(28,8))), 2)::double,
    round(coalesce(sum(cast(intent_value as decimal(28,8))), 0), 2)::double,
    round(sum(cast(server_amount as decimal(28,8))) - coalesce(sum(cast(intent_value as decimal(28,8))), 0), 2)::double
from fct_reconciliation group by report_date
