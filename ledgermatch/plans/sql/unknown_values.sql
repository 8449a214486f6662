-- needs: stg_client_events, stg_server_logs
select 'stg_client_events' as table_name, 'event_name' as column_name, event_name as value, count(*) as "rows"
from stg_client_events where event_name is not null and event_name not in ('page_view', 'add_to_cart', 'purchase_intent') group by event_name
union all
select 'stg_server_logs', 'status', status, count(*)
from stg_server_logs where status is not null and status not in ('completed', 'failed') group by status
union all
select 'stg_client_events', 'traffic_source', traffic_source, count(*)
from stg_client_events where traffic_source is not null
    and traffic_source not in (select traffic_source from traffic_sources where traffic_source is not null)
group by traffic_source
