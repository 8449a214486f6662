-- needs: client_flat
select *,
    case when event_id is null then 'missing_event_id'
         when user_id is null then 'missing_user_id'
         when event_name is null then 'missing_event_name'
         when event_timestamp is null then 'bad_timestamp' end as reject_reason
from client_flat
