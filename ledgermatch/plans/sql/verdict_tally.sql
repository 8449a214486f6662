-- needs: parse_findings, extract_json_payloads
with v as (
    select f.run_id,
        case when p.payload_type = 'object' then coalesce(p.payload::json ->> 'status', 'unverified')
             else 'unverified' end as status
    from parse_findings f
    left join extract_json_payloads p on p.run_id = f.run_id and p.position = f.position and p.position >= 1
),
runs as (select distinct run_id from audit_responses)
select r.run_id,
    count(v.run_id) as generated,
    count(*) filter (where v.status = 'confirmed') as confirmed,
    count(*) filter (where v.status = 'retracted') as retracted,
    count(*) filter (where v.status = 'revised') as revised,
    count(*) filter (where v.status = 'unverified') as unverified,
    count(*) filter (where v.run_id is not null and (v.status is null or v.status not in ('confirmed', 'retracted', 'revised', 'unverified'))) as other
from runs r left join v on r.run_id = v.run_id
group by r.run_id
