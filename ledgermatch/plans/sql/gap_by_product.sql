-- needs: fct_reconciliation
with t as (
    select product_id,
        coalesce(sum(cast(intent_value as decimal(28,8))) filter (where reconciliation_status = 'intent_but_failed'), 0) as o,
        coalesce(sum(cast(server_amount as decimal(28,8))) filter (where reconciliation_status = 'unattributed_server_tx'), 0) as u,
        coalesce(sum(cast(server_amount as decimal(28,8))) filter (where reconciliation_status = 'confirmed_revenue'), 0) as c
    from fct_reconciliation group by product_id
)
select product_id, round(o, 2)::double as client_overcount, round(u, 2)::double as server_undercount,
    round(c, 2)::double as confirmed, round(u - o, 2)::double as net_server_surplus from t
