-- needs: fct_reconciliation
with d as (
    select report_date,
        coalesce(sum(cast(intent_value as decimal(28,8))) filter (where event_id is not null), 0) as i,
        coalesce(sum(cast(server_amount as decimal(28,8))) filter (where reconciliation_status = 'confirmed_revenue'), 0) as a
    from fct_reconciliation group by report_date
),
c as (select *, cast(round(i, 2) * 100 as bigint) as ic, round(i - a, 2)::double as gap from d)
select report_date, round(i, 2)::double as client_intent, gap,
    case when sum(ic) over () = 0 then null
         else ((20000 * ic + sum(ic) over ()) // (2 * sum(ic) over ())) / 10000.0 end as intent_share,
    (rank() over (order by gap desc))::int as gap_rank
from c
