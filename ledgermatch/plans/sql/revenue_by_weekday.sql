-- needs: dim_dates, fct_revenue_summary
with t as (
    select d.day_of_week_num, d.day_of_week_name, d.is_weekend, count(*) as days,
        coalesce(sum(s.tx_count), 0)::bigint as tx_count,
        coalesce(sum(cast(s.server_revenue as decimal(28,8))), 0) as sr,
        coalesce(sum(cast(s.client_declared_revenue as decimal(28,8))), 0) as cr
    from dim_dates d left join (select * from fct_revenue_summary where reconciliation_status = 'TOTAL') s
        on d.date_day = s.report_date
    group by d.day_of_week_num, d.day_of_week_name, d.is_weekend
)
select day_of_week_num, day_of_week_name, is_weekend, days, tx_count, round(sr, 2)::double as server_revenue,
    round(cr, 2)::double as client_declared_revenue,
    (sign((sr * 100000000)::hugeint) * ((2 * abs((sr * 100000000)::hugeint) + days * 1000000) // (2 * days * 1000000))) / 100.0 as avg_daily_server_revenue
from t
