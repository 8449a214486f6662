-- needs: fct_user_journey
select user_id, activity_date, had_page_view, had_add_to_cart, had_purchase_intent, had_conversion, server_revenue
from fct_user_journey where had_conversion and not had_purchase_intent
order by server_revenue desc, user_id, activity_date limit 10
