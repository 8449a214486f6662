-- needs: stg_client_events
select product_id, count(distinct user_id)::double as users_reached,
    count(distinct user_id) filter (where event_name = 'purchase_intent')::double as intent_users
from stg_client_events where product_id is not null group by product_id
