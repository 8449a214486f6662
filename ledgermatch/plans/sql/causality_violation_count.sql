-- needs: fct_reconciliation
select count(*) filter (where not server_after_client) as causality_violations from fct_reconciliation
