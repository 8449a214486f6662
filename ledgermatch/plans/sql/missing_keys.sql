-- needs: ingest_client_events, ingest_server_logs
select 'client_events' as feed, event_id as record_id, count(*) as copies from client_events
where event_id is not null and event_id not in (select event_id from ingest_client_events) group by event_id
union all
select 'server_logs', tx_id, count(*) from server_logs
where tx_id is not null and tx_id not in (select tx_id from ingest_server_logs) group by tx_id
