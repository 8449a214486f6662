-- needs: stg_client_events
select e.event_id, e.event_timestamp, e.user_id, e.event_name, e.url, e.traffic_source, e.product_id, e.intent_value,
       t.funnel_stage, t.funnel_order, s.channel_type, s.is_paid
from stg_client_events e
left join event_types t on e.event_name = t.event_name
left join traffic_sources s on e.traffic_source = s.traffic_source
