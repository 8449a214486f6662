-- needs: stg_client_events, stg_server_logs, dim_users, dim_products, dim_dates, fct_user_journey, fct_reconciliation, fct_revenue_summary
with r as (
    select 'unique' as check_type, 'stg_client_events' as table_name, 'event_id' as column_name,
        (select count(*) from (select event_id from stg_client_events where event_id is not null group by 1 having count(*) > 1)) as failures
    union all select 'unique', 'stg_server_logs', 'tx_id', (select count(*) from (select tx_id from stg_server_logs where tx_id is not null group by 1 having count(*) > 1))
    union all select 'unique', 'event_types', 'event_name', (select count(*) from (select event_name from event_types where event_name is not null group by 1 having count(*) > 1))
    union all select 'unique', 'traffic_sources', 'traffic_source', (select count(*) from (select traffic_source from traffic_sources where traffic_source is not null group by 1 having count(*) > 1))
    union all select 'unique', 'dim_users', 'user_id', (select count(*) from (select user_id from dim_users where user_id is not null group by 1 having count(*) > 1))
    union all select 'unique', 'dim_products', 'product_id', (select count(*) from (select product_id from dim_products where product_id is not null group by 1 having count(*) > 1))
    union all select 'unique', 'dim_dates', 'date_day', (select count(*) from (select date_day from dim_dates where date_day is not null group by 1 having count(*) > 1))
    union all select 'unique', 'fct_reconciliation', 'tx_id', (select count(*) from (select tx_id from fct_reconciliation where tx_id is not null group by 1 having count(*) > 1))
    union all select 'not_null', 'stg_client_events', 'event_id', (select count(*) from stg_client_events where event_id is null)
    union all select 'not_null', 'stg_client_events', 'event_timestamp', (select count(*) from stg_client_events where event_timestamp is null)
    union all select 'not_null', 'stg_client_events', 'user_id', (select count(*) from stg_client_events where user_id is null)
    union all select 'not_null', 'stg_client_events', 'event_name', (select count(*) from stg_client_events where event_name is null)
    union all select 'not_null', 'stg_server_logs', 'tx_id', (select count(*) from stg_server_logs where tx_id is null)
    union all select 'not_null', 'stg_server_logs', 'tx_timestamp', (select count(*) from stg_server_logs where tx_timestamp is null)
    union all select 'not_null', 'stg_server_logs', 'user_id', (select count(*) from stg_server_logs where user_id is null)
    union all select 'not_null', 'stg_server_logs', 'status', (select count(*) from stg_server_logs where status is null)
    union all select 'not_null', 'stg_server_logs', 'amount', (select count(*) from stg_server_logs where amount is null)
    union all select 'not_null', 'event_types', 'event_name', (select count(*) from event_types where event_name is null)
    union all select 'not_null', 'event_types', 'funnel_order', (select count(*) from event_types where funnel_order is null)
    union all select 'not_null', 'traffic_sources', 'traffic_source', (select count(*) from traffic_sources where traffic_source is null)
    union all select 'not_null', 'traffic_sources', 'channel_type', (select count(*) from traffic_sources where channel_type is null)
    union all select 'not_null', 'dim_users', 'user_id', (select count(*) from dim_users where user_id is null)
    union all select 'not_null', 'dim_products', 'product_id', (select count(*) from dim_products where product_id is null)
    union all select 'not_null', 'dim_dates', 'date_day', (select count(*) from dim_dates where date_day is null)
    union all select 'not_null', 'fct_user_journey', 'user_id', (select count(*) from fct_user_journey where user_id is null)
    union all select 'not_null', 'fct_user_journey', 'activity_date', (select count(*) from fct_user_journey where activity_date is null)
    union all select 'not_null', 'fct_reconciliation', 'tx_id', (select count(*) from fct_reconciliation where tx_id is null)
    union all select 'not_null', 'fct_reconciliation', 'reconciliation_status', (select count(*) from fct_reconciliation where reconciliation_status is null)
    union all select 'not_null', 'fct_revenue_summary', 'report_date', (select count(*) from fct_revenue_summary where report_date is null)
    union all select 'not_null', 'fct_revenue_summary', 'reconciliation_status', (select count(*) from fct_revenue_summary where reconciliation_status is null)
    union all select 'accepted_values', 'stg_client_events', 'event_name', (select count(*) from stg_client_events where event_name not in ('page_view', 'add_to_cart', 'purchase_intent'))
    union all select 'accepted_values', 'event_types', 'event_name', (select count(*) from event_types where event_name not in ('page_view', 'add_to_cart', 'purchase_intent'))
    union all select 'accepted_values', 'stg_server_logs', 'status', (select count(*) from stg_server_logs where status not in ('completed', 'failed'))
    union all select 'accepted_values', 'fct_reconciliation', 'reconciliation_status', (select count(*) from fct_reconciliation where reconciliation_status not in ('confirmed_revenue', 'intent_but_failed', 'unattributed_server_tx', 'failed_unattributed'))
    union all select 'dangling_links', 'fct_reconciliation', null, (select count(*) from fct_reconciliation where ext_id is not null and event_id is null)
    union all select 'amount_drift', 'fct_reconciliation', null, (select count(*) from fct_reconciliation where reconciliation_status = 'confirmed_revenue' and abs(cast(amount_delta as decimal(28,8))) > 0.01)
    union all select 'causality_violations', 'fct_reconciliation', null, (select count(*) from fct_reconciliation where not server_after_client)
)
select check_type, table_name, column_name, failures::bigint as failures, case when failures = 0 then 'pass' else 'fail' end as status from r
