-- needs: fct_reconciliation
select tx_id, ext_id, client_timestamp, tx_timestamp, lag_minutes from fct_reconciliation where not server_after_client
