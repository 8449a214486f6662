-- needs: fct_reconciliation
select tx_id, ext_id, user_id, status, server_amount, intent_value, reconciliation_status,
    strftime(report_date, '%Y-%m-%d') as report_date
from fct_reconciliation where reconciliation_status = 'intent_but_failed'
order by server_amount desc, tx_id limit 10
