-- needs: fct_revenue_summary
select strftime(report_date, '%Y-%m-%d') as report_date, reconciliation_status, tx_count,
    server_revenue, client_declared_revenue, revenue_delta
from fct_revenue_summary
order by report_date, reconciliation_status nulls last
