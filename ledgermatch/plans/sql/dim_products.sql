-- needs: int_events_enriched
with e as (select * from int_events_enriched where product_id is not null),
a as (
    select product_id,
        count(*) filter (where event_name = 'add_to_cart') as total_add_to_cart,
        count(distinct user_id) filter (where event_name = 'add_to_cart') as unique_users_carted,
        count(*) filter (where event_name = 'purchase_intent') as total_purchase_intents,
        count(distinct user_id) filter (where event_name = 'purchase_intent') as unique_users_intented,
        sum(cast(intent_value as decimal(28,8))) filter (where event_name = 'purchase_intent') as v,
        count(intent_value) filter (where event_name = 'purchase_intent') as nv
    from e group by product_id
)
select product_id, total_add_to_cart, unique_users_carted, total_purchase_intents, unique_users_intented,
    coalesce(round(v, 2)::double, 0.0) as total_intent_value,
    case when nv = 0 then 0.0 else
        (sign((v * 100000000)::hugeint) * ((2 * abs((v * 100000000)::hugeint) + nv * 1000000) // (2 * nv * 1000000))) / 100.0 end as avg_intent_value,
    case when total_add_to_cart = 0 then null else
        ((2000 * total_purchase_intents + total_add_to_cart) // (2 * total_add_to_cart)) / 1000.0 end as cart_to_intent_rate
from a
