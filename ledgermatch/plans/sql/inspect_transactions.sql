-- needs: fct_reconciliation
select tx_id, ext_id, status, server_amount, reconciliation_status
from fct_reconciliation
where tx_id in ('tx_1000', 'tx_1001', 'tx_1002', 'tx_1003', 'tx_1004', 'tx_1005')
order by tx_id
