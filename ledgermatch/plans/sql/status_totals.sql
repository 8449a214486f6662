-- needs: fct_revenue_summary
select reconciliation_status, sum(tx_count)::bigint as tx_count,
    round(sum(cast(server_revenue as decimal(28,8))), 2)::double as server_revenue,
    round(sum(cast(client_declared_revenue as decimal(28,8))), 2)::double as client_declared_revenue
from fct_revenue_summary
where reconciliation_status is null or reconciliation_status <> 'TOTAL'
group by reconciliation_status
