with c as (
    select count(*) filter (where event_id is null) as event_id, count(*) filter (where "timestamp" is null) as "timestamp",
        count(*) filter (where user_id is null) as user_id, count(*) filter (where event_name is null) as event_name
    from client_events
),
s as (
    select count(*) filter (where tx_id is null) as tx_id, count(*) filter (where "timestamp" is null) as "timestamp",
        count(*) filter (where user_id is null) as user_id, count(*) filter (where status is null) as status,
        count(*) filter (where amount is null) as amount
    from server_logs
),
u as (
    select 'client_events' as feed, column_name, null_rows from (unpivot c on * into name column_name value null_rows)
    union all
    select 'server_logs', column_name, null_rows from (unpivot s on * into name column_name value null_rows)
)
select feed, column_name, null_rows::bigint as null_rows, null_rows = 0 as passed from u
