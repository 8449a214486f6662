-- needs: fct_reconciliation
select tx_id, ext_id, status, server_amount, coalesce(intent_value, 0.0) as intent_value, amount_delta,
    reconciliation_status, strftime(report_date, '%Y-%m-%d') as report_date
from fct_reconciliation
where reconciliation_status is not null and reconciliation_status <> 'confirmed_revenue'
order by server_amount desc, tx_id
limit 25
