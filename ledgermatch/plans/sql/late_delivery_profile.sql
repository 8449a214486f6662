-- needs: client_checked, server_checked
with v as (
    select 'client_events' as feed, cast(received_at as timestamp) as received, event_timestamp as ts from client_checked where reject_reason is null
    union all
    select 'server_logs', cast(received_at as timestamp), tx_timestamp from server_checked where reject_reason is null
),
d as (select *, epoch_us(received) - epoch_us(ts) as delay from v)
select feed, cast(received as date) as received_date, count(*) as "rows",
    count(*) filter (where delay > 3600000000) as late_rows, floor(max(delay) / 60000000.0)::bigint as max_delay_minutes,
    count(distinct cast(ts as date)) filter (where delay > 3600000000) as late_event_days
from d group by feed, cast(received as date)
