-- needs: server_checked
-- The newest delivery at each moment, then only the moments at which something changed.
with moments as (
    select distinct on (tx_id, received_at) * from server_checked where reject_reason is null
    order by tx_id, received_at, batch_file desc, tx_timestamp desc nulls last, user_id desc nulls last, status desc nulls last, amount desc nulls last, ext_id desc nulls last
), compared as (
    select *, row_number() over w = 1 or row(tx_timestamp, user_id, status, amount, ext_id)
        is distinct from lag(row(tx_timestamp, user_id, status, amount, ext_id)) over w as is_change
    from moments window w as (partition by tx_id order by received_at)
)
select tx_id, received_at as valid_from, lead(received_at) over (partition by tx_id order by received_at) as valid_to,
    tx_timestamp, user_id, status, amount, ext_id
from compared where is_change
