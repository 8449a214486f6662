-- needs: kept_meta, fct_reconciliation
with tries as (
    select f.event_id, f.status, f.server_amount, m.attempt, row_number() over (partition by f.event_id order by f.tx_timestamp, m.attempt nulls last, f.tx_id) as n
    from fct_reconciliation f join kept_meta m using (tx_id) where f.event_id is not null
), paid as (
    select event_id, min(n) as n from tries where status = 'completed' group by event_id
)
select t.event_id, count(*) as payments, min_by(status, t.n) as first_status, max_by(status, t.n) as final_status,
    round(coalesce(sum(cast(server_amount as decimal(28,8))) filter (t.n = p.n and attempt > 1), 0), 2)::double as recovered_amount,
    round(coalesce(sum(cast(server_amount as decimal(28,8))) filter (t.n > p.n and status = 'completed'), 0), 2)::double as double_charged_amount
from tries t left join paid p using (event_id) group by t.event_id having count(*) > 1
