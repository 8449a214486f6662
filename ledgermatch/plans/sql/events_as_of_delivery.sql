-- needs: client_checked
select event_id, event_timestamp, user_id, event_name, url, traffic_source, product_id, intent_value, received_at, batch_file
from (
    select *, row_number() over (
        partition by event_id
        order by received_at desc, batch_file desc, event_timestamp desc nulls last, user_id desc nulls last,
                 event_name desc nulls last, url desc nulls last, traffic_source desc nulls last,
                 product_id desc nulls last, intent_value desc nulls last) as rn
    from client_checked
    where reject_reason is null and received_at <= timestamptz '2024-03-16 00:00:00+00'
) where rn = 1
