-- needs: kept_meta
select gateway, count(*) as payments,
    round(coalesce(sum(cast(amount as decimal(28,8))) filter (status = 'completed'), 0), 2)::double as settled_revenue,
    round(coalesce(sum(cast(amount as decimal(28,8))) filter (status = 'failed'), 0), 2)::double as failed_amount,
    round(coalesce(sum(cast(amount as decimal(28,8))) filter (status = 'completed' and ext_id is null), 0), 2)::double as unlinked_revenue
from kept_meta group by gateway
