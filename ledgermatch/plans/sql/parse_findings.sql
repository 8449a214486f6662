-- needs: extract_json_payloads
with e as (
    select run_id, i as position, payload::json -> (i - 1) as el
    from extract_json_payloads, range(1, 6) t(i)
    where position = 0 and payload_type = 'array' and i <= json_array_length(payload::json)
)
select run_id, position::int as position,
    coalesce(el ->> 'id', 'F' || position) as finding_id,
    coalesce(el ->> 'title', 'Untitled') as title,
    el ->> 'finding' as finding,
    el ->> 'category' as category,
    coalesce(try_cast(el ->> 'estimated_impact_usd' as double), 0.0) as estimated_impact_usd,
    el ->> 'confidence' as confidence,
    coalesce(el ->> 'verification_sql', '') as verification_sql
from e where json_type(el) = 'OBJECT'
