-- needs: fct_reconciliation
with d as (
    select report_date,
        coalesce(sum(cast(intent_value as decimal(28,8))) filter (where event_id is not null), 0) as i,
        coalesce(sum(cast(server_amount as decimal(28,8))) filter (where reconciliation_status = 'confirmed_revenue'), 0) as a,
        coalesce(sum(cast(server_amount as decimal(28,8))) filter (where reconciliation_status = 'unattributed_server_tx'), 0) as u
    from fct_reconciliation group by grouping sets ((report_date), ())
)
select report_date, round(i, 2)::double as client_intent, round(a, 2)::double as attributed,
    round(u, 2)::double as unattributed, round(i - a, 2)::double as gap
from d
