-- needs: fct_user_journey
with a as (
    select grouping(primary_channel_type) = 1 as is_total, primary_channel_type, count(*) as user_days,
        count(*) filter (where had_page_view) as with_page_view,
        count(*) filter (where had_add_to_cart) as with_add_to_cart,
        count(*) filter (where had_purchase_intent) as with_purchase_intent,
        count(*) filter (where had_conversion) as with_conversion
    from fct_user_journey group by grouping sets ((primary_channel_type), ())
)
select is_total, primary_channel_type, user_days, with_page_view, with_add_to_cart, with_purchase_intent, with_conversion,
    case when with_page_view = 0 then null else ((20000 * with_add_to_cart + with_page_view) // (2 * with_page_view)) / 10000.0 end as view_to_cart,
    case when with_add_to_cart = 0 then null else ((20000 * with_purchase_intent + with_add_to_cart) // (2 * with_add_to_cart)) / 10000.0 end as cart_to_intent,
    case when with_purchase_intent = 0 then null else ((20000 * with_conversion + with_purchase_intent) // (2 * with_purchase_intent)) / 10000.0 end as intent_to_conversion,
    user_days - with_page_view as days_without_page_view
from a
