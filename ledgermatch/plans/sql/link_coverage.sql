-- needs: stg_client_events, stg_server_logs
with r as (select ext_id, count(*) as refs from stg_server_logs where ext_id is not null group by ext_id)
select e.event_name, count(*) as events,
    count(*) filter (where coalesce(r.refs, 0) = 0) as unreferenced,
    count(*) filter (where r.refs = 1) as referenced_once,
    count(*) filter (where r.refs >= 2) as referenced_more
from stg_client_events e left join r on e.event_id = r.ext_id
group by e.event_name
