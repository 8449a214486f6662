-- needs: stg_server_logs
select user_id,
    count(*) as total_txns,
    count(*) filter (where status = 'completed') as completed_txns,
    count(*) filter (where status = 'failed') as failed_txns,
    round(sum(cast(amount as decimal(28,8))) filter (where status = 'completed'), 2)::double as total_revenue,
    (sign(sum(cast(amount as decimal(28,8)) * 100000000)::hugeint)
        * ((2 * abs(sum(cast(amount as decimal(28,8)) * 100000000)::hugeint) + count(*) * 1000000) // (2 * count(*) * 1000000))
    ) / 100.0 as avg_tx_amount,
    min(tx_timestamp) as first_tx_at,
    max(tx_timestamp) as last_tx_at
from stg_server_logs
group by user_id
