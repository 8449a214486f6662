-- needs: server_checked
select tx_id, tx_timestamp, user_id, status, amount, ext_id, received_at, batch_file
from (
    select *, row_number() over (
        partition by tx_id
        order by received_at desc, batch_file desc, tx_timestamp desc nulls last, user_id desc nulls last,
                 status desc nulls last, amount desc nulls last, ext_id desc nulls last) as rn
    from server_checked
    where reject_reason is null
) where rn = 1
