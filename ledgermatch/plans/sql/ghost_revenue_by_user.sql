-- needs: fct_reconciliation
select user_id,
    round(coalesce(sum(cast(server_amount as decimal(28,8))) filter (where reconciliation_status = 'confirmed_revenue'), 0), 2)::double as server_confirmed,
    round(coalesce(sum(cast(intent_value as decimal(28,8))), 0), 2)::double as client_declared,
    round(coalesce(sum(cast(server_amount as decimal(28,8))) filter (where reconciliation_status = 'unattributed_server_tx'), 0), 2)::double as ghost_revenue
from fct_reconciliation group by user_id
