-- needs: ingest_server_logs
select status, count(*) as payments from ingest_server_logs group by status order by status
