-- needs: stg_server_logs
select date_trunc('hour', tx_timestamp) as hour_start, count(*) as payments,
    count(*) filter (where ext_id is not null) as linked,
    ((20000 * count(*) filter (where ext_id is not null) + count(*)) // (2 * count(*))) / 10000.0 as linked_share,
    round(coalesce(sum(cast(amount as decimal(28,8))) filter (where status = 'completed'), 0), 2)::double as completed_amount,
    round(coalesce(sum(cast(amount as decimal(28,8))) filter (where status = 'completed' and ext_id is null), 0), 2)::double as unlinked_completed_amount
from stg_server_logs group by date_trunc('hour', tx_timestamp)
