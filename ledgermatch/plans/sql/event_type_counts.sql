-- needs: ingest_client_events
select event_name, count(*) as events from ingest_client_events group by event_name order by events desc, event_name
