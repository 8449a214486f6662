-- needs: stg_client_events, stg_server_logs, int_events_enriched, int_user_transaction_summary, fct_reconciliation, fct_revenue_summary, fct_user_journey, dim_users, dim_products, dim_dates
select 'event_types' as relation, 'lookup' as kind, (select count(*) from event_types) as "rows"
union all select 'traffic_sources', 'lookup', (select count(*) from traffic_sources)
union all select 'stg_client_events', 'view', (select count(*) from stg_client_events)
union all select 'stg_server_logs', 'view', (select count(*) from stg_server_logs)
union all select 'int_events_enriched', 'view', (select count(*) from int_events_enriched)
union all select 'int_user_transaction_summary', 'view', (select count(*) from int_user_transaction_summary)
union all select 'fct_reconciliation', 'table', (select count(*) from fct_reconciliation)
union all select 'fct_revenue_summary', 'table', (select count(*) from fct_revenue_summary)
union all select 'fct_user_journey', 'table', (select count(*) from fct_user_journey)
union all select 'dim_users', 'table', (select count(*) from dim_users)
union all select 'dim_products', 'table', (select count(*) from dim_products)
union all select 'dim_dates', 'table', (select count(*) from dim_dates)
