-- needs: fct_reconciliation
with t as (
    select user_id, report_date,
        coalesce(sum(cast(intent_value as decimal(28,8))) filter (where reconciliation_status = 'intent_but_failed'), 0) as o,
        coalesce(sum(cast(server_amount as decimal(28,8))) filter (where reconciliation_status = 'unattributed_server_tx'), 0) as u
    from fct_reconciliation group by user_id, report_date
)
select user_id, report_date, round(o, 2)::double as client_overcount, round(u, 2)::double as server_undercount,
    round(u - o, 2)::double as net_server_surplus from t
