-- needs: client_checked, server_checked
with f as (
    select 'client_events' as feed, batch_file, reject_reason from client_checked
    union all
    select 'server_logs', batch_file, reject_reason from server_checked
),
n as (select feed, batch_file, count(*) as file_rows from f group by feed, batch_file),
r as (select feed, batch_file, reject_reason as reason, count(*) as rejected_rows from f where reject_reason is not null group by all)
select r.feed, r.batch_file, r.reason, r.rejected_rows, n.file_rows,
    ((20000 * r.rejected_rows + n.file_rows) // (2 * n.file_rows)) / 10000.0 as rejected_share
from r join n using (feed, batch_file)
