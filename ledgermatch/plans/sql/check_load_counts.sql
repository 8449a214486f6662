-- needs: client_checked, server_checked, ingest_client_events, ingest_server_logs
with r as (
    select 'client_events' as scope,
        (select count(distinct event_id) from client_checked where reject_reason is null) as expected,
        (select count(*) from ingest_client_events) as loaded
    union all
    select 'client_events:purchase_intent',
        (select count(distinct event_id) from client_checked where reject_reason is null and event_name = 'purchase_intent'),
        (select count(*) from ingest_client_events where event_name = 'purchase_intent')
    union all
    select 'server_logs',
        (select count(distinct tx_id) from server_checked where reject_reason is null),
        (select count(*) from ingest_server_logs)
)
select scope, expected, loaded, expected = loaded as passed from r
