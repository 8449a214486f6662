-- needs: client_checked, server_checked
select 'client_events' as feed, event_id as record_id, reject_reason as reason, received_at, batch_file
from client_checked where reject_reason is not null
union all
select 'server_logs', tx_id, reject_reason, received_at, batch_file
from server_checked where reject_reason is not null
