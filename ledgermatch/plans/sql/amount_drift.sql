-- needs: fct_reconciliation
select tx_id, ext_id, server_amount, intent_value, amount_delta from fct_reconciliation
where reconciliation_status = 'confirmed_revenue' and abs(cast(amount_delta as decimal(28,8))) > 0.01
