with t as (
    select event_name, count(*) as event_rows,
        count(properties.url) as url, count(properties."source") as "source", count(properties.product_id) as product_id,
        count(properties."value") as "value", count(properties.currency) as currency,
        count(properties.discount_code) as discount_code, count(properties.referrer) as referrer
    from client_events group by event_name
),
u as (
    unpivot t on url, "source", product_id, "value", currency, discount_code, referrer into name property value "rows"
)
select event_name, property, "rows"::bigint as "rows", event_rows,
    ((20000 * "rows" + event_rows) // (2 * event_rows)) / 10000.0 as share,
    property in ('currency', 'discount_code', 'referrer') as dropped
from u where "rows" > 0
