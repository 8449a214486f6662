-- needs: fct_reconciliation
select tx_id, ext_id, status, server_amount from fct_reconciliation where ext_id is not null and event_id is null
