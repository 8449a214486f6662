-- needs: stg_server_logs
select d::date as date_day,
    year(d)::int as year, month(d)::int as month, day(d)::int as day_of_month,
    dayofweek(d)::int as day_of_week_num,
    strftime(d, '%A') as day_of_week_name, strftime(d, '%B') as month_name,
    dayofweek(d) in (0, 6) as is_weekend
from (
    select unnest(generate_series(min(cast(tx_timestamp as date)), max(cast(tx_timestamp as date)), interval 1 day)) as d
    from stg_server_logs
)
