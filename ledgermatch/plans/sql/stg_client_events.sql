-- needs: ingest_client_events
select event_id, event_timestamp, user_id, event_name, url, traffic_source, product_id, intent_value
from ingest_client_events
