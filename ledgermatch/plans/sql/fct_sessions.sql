-- needs: int_events_enriched, fct_reconciliation
-- Events numbered into sessions by their pauses, then summed up with the sales linked to them.
with paused as (
    select *, event_timestamp - lag(event_timestamp) over (partition by user_id order by event_timestamp) > interval 30 minute as is_new
    from int_events_enriched
), numbered as (
    select *, count(*) filter (is_new) over (partition by user_id order by event_timestamp) as session from paused
), settled as (
    select event_id, sum(cast(server_amount as decimal(28,8))) as revenue
    from fct_reconciliation where reconciliation_status = 'confirmed_revenue' and event_id is not null group by event_id
)
select user_id, min(event_timestamp) as session_start, max(event_timestamp) as session_end, count(*) as events,
    count(*) filter (event_name = 'page_view') as page_views,
    count(*) filter (event_name = 'add_to_cart') as add_to_cart_count,
    count(*) filter (event_name = 'purchase_intent') as purchase_intent_count,
    (min((event_timestamp, traffic_source)) filter (traffic_source is not null))[2] as entry_source,
    coalesce(bool_or(is_paid), false) as any_paid_session,
    round(coalesce(sum(revenue), 0), 2)::double as settled_revenue
from numbered left join settled using (event_id)
group by user_id, session
