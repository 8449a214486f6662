-- needs: ingest_server_logs
-- Kept payments with gateway and attempt of the row they were kept from.
select k.*, r.meta.gateway as gateway, r.meta.attempt as attempt
from ingest_server_logs k join (select distinct tx_id, received_at, batch_file, status, amount as given, meta from server_logs) r
    on r.tx_id = k.tx_id and r.received_at = k.received_at and r.batch_file = k.batch_file and r.status = k.status
        and try_cast(r.given as double) = k.amount and r.meta.ext_id is not distinct from k.ext_id
