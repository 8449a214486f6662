-- needs: server_flat
select *,
    case when tx_id is null then 'missing_tx_id'
         when user_id is null then 'missing_user_id'
         when status is null then 'missing_status'
         when tx_timestamp is null then 'bad_timestamp'
         when amount is null then 'bad_amount' end as reject_reason
from server_flat
