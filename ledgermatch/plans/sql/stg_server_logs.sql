-- needs: ingest_server_logs
select tx_id, tx_timestamp, user_id, status, amount, ext_id
from ingest_server_logs
