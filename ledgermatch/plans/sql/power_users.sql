-- needs: fct_reconciliation
select user_id, count(*) as confirmed_txns, round(sum(cast(server_amount as decimal(28,8))), 2)::double as confirmed_revenue
from fct_reconciliation where reconciliation_status = 'confirmed_revenue'
group by user_id
order by confirmed_txns desc, sum(cast(server_amount as decimal(28,8))) desc, user_id
limit 10
