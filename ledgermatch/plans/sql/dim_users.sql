-- needs: int_events_enriched, stg_server_logs
with activity as (
    select user_id, true as seen, event_timestamp as moment, event_name as what, traffic_source as source, null::decimal(28,8) as paid
    from int_events_enriched
    union all
    select user_id, false, tx_timestamp, status, null, cast(amount as decimal(28,8)) from stg_server_logs
)
select user_id,
    min(moment) filter (where seen) as first_event_at,
    max(moment) filter (where seen) as last_event_at,
    count(*) filter (where seen) as total_events,
    count(*) filter (where seen and what = 'page_view') as page_views,
    count(*) filter (where seen and what = 'add_to_cart') as add_to_cart_count,
    count(*) filter (where seen and what = 'purchase_intent') as purchase_intent_count,
    (select a.source from activity a where a.user_id = activity.user_id and a.source is not null
        group by a.source order by count(*) desc, a.source limit 1) as primary_traffic_source,
    count(*) filter (where not seen) as total_txns,
    count(*) filter (where not seen and what = 'completed') as completed_txns,
    count(*) filter (where not seen and what = 'failed') as failed_txns,
    round(coalesce(sum(paid) filter (where not seen and what = 'completed'), 0), 2)::double as total_revenue,
    -- whole cents, half up, in integers: amounts are multiples of 1e-8
    coalesce((2 * cast(sum(paid) * 100000000 as hugeint) + count(paid) * 1000000) // nullif(2 * count(paid) * 1000000, 0) / 100.0, 0.0) as avg_tx_amount,
    min(moment) filter (where not seen) as first_tx_at,
    max(moment) filter (where not seen) as last_tx_at,
    bool_or(seen) as has_client_activity,
    bool_or(not seen) as has_server_activity
from activity group by user_id
