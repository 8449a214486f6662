-- needs: stg_server_logs
with p as (
    select tx_id, cast(regexp_extract(tx_id, '^tx_(\d+)$', 1) as hugeint) as n, ext_id is not null as linked, amount
    from stg_server_logs where regexp_full_match(tx_id, 'tx_\d+')
),
s as (
    select *, case when lag(linked) over (order by n) is distinct from linked then 1 else 0 end as st from p
),
g as (select *, sum(st) over (order by n rows between unbounded preceding and current row) as run from s)
select bool_or(linked) as linked, arg_min(tx_id, n) as first_tx_id, arg_max(tx_id, n) as last_tx_id,
    count(*) as tx_count, round(sum(cast(amount as decimal(28,8))), 2)::double as amount
from g group by run
