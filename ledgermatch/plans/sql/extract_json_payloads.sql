with r as (select distinct on (run_id, position) run_id, position, text from audit_responses),
c as (
    select run_id, position,
        regexp_replace(text, '^\s+|\s+$', '', 'g') as w,
        case when strpos(text, '[') > 0 and strpos(reverse(text), ']') > 0
                  and length(text) - strpos(reverse(text), ']') + 1 > strpos(text, '[')
             then substr(text, strpos(text, '['), length(text) - strpos(reverse(text), ']') + 1 - strpos(text, '[') + 1) end as a,
        case when strpos(text, '{') > 0 and strpos(reverse(text), '}') > 0
                  and length(text) - strpos(reverse(text), '}') + 1 > strpos(text, '{')
             then substr(text, strpos(text, '{'), length(text) - strpos(reverse(text), '}') + 1 - strpos(text, '{') + 1) end as o
    from r
),
p as (
    select run_id, position,
        case when json_valid(w) then w when json_valid(a) then a when json_valid(o) then o end as payload
    from c
)
select run_id, position, payload,
    case when payload is null then null
         when json_type(payload::json) = 'ARRAY' then 'array'
         when json_type(payload::json) = 'OBJECT' then 'object'
         else 'scalar' end as payload_type
from p
