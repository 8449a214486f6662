-- needs: fct_reconciliation
with m as (
    select report_date, lag_minutes,
        row_number() over (partition by report_date order by lag_minutes) as pos,
        count(*) over (partition by report_date) as n
    from fct_reconciliation where event_id is not null
)
select report_date, max(n) as pairs,
    max(lag_minutes) filter (where pos = greatest(1, ceil(0.5 * n))) as p50_lag,
    max(lag_minutes) filter (where pos = greatest(1, ceil(0.9 * n))) as p90_lag,
    max(lag_minutes) filter (where pos = greatest(1, ceil(0.99 * n))) as p99_lag
from m group by report_date
