-- needs: int_events_enriched, stg_server_logs
with happened as (
    select user_id, event_timestamp::date as activity_date, 'e:' || event_name as what, product_id, traffic_source, channel_type,
        is_paid, cast(intent_value as decimal(28,8)) as money
    from int_events_enriched
    union all
    select user_id, tx_timestamp::date, 't:' || status, null, null, null, null, cast(amount as decimal(28,8)) from stg_server_logs
),
usual as (
    select user_id, activity_date, kind, value,
        row_number() over (partition by user_id, activity_date, kind order by count(*) desc, value) as place
    from (select user_id, activity_date, unnest(['source', 'channel']) as kind, unnest([traffic_source, channel_type]) as value from happened)
    where value is not null group by user_id, activity_date, kind, value
),
tops as (
    select user_id, activity_date, max(value) filter (where kind = 'source') as source, max(value) filter (where kind = 'channel') as channel
    from usual where place = 1 group by user_id, activity_date
),
days as (
    select user_id, activity_date,
        count(*) filter (where what = 'e:page_view') as page_views,
        count(*) filter (where what = 'e:add_to_cart') as add_to_cart_count,
        count(distinct case when what = 'e:add_to_cart' then product_id end) as unique_products_carted,
        count(*) filter (where what = 'e:purchase_intent') as purchase_intent_count,
        count(distinct case when what = 'e:purchase_intent' then product_id end) as unique_products_intented,
        round(coalesce(sum(money) filter (where what = 'e:purchase_intent'), 0), 2)::double as total_intent_value,
        coalesce(bool_or(is_paid), false) as any_paid_session,
        count(*) filter (where what like 't:%') as total_txns,
        count(*) filter (where what = 't:completed') as completed_txns,
        count(*) filter (where what = 't:failed') as failed_txns,
        round(coalesce(sum(money) filter (where what = 't:completed'), 0), 2)::double as server_revenue
    from happened group by user_id, activity_date
)
select user_id, activity_date, page_views, add_to_cart_count, unique_products_carted, purchase_intent_count, unique_products_intented,
    total_intent_value, source as primary_traffic_source, channel as primary_channel_type, any_paid_session,
    total_txns, completed_txns, failed_txns, server_revenue,
    page_views > 0 as had_page_view, add_to_cart_count > 0 as had_add_to_cart, purchase_intent_count > 0 as had_purchase_intent,
    completed_txns > 0 as had_conversion
from days left join tops using (user_id, activity_date)
