-- needs: fct_reconciliation
select reconciliation_status, count(*) as pairs,
    count(*) filter (where cast(amount_delta as decimal(28,8)) = 0) as exact_amount_matches,
    min(lag_minutes) as min_lag_minutes, max(lag_minutes) as max_lag_minutes,
    count(*) filter (where server_after_client) as causal_pairs
from fct_reconciliation where event_id is not null group by reconciliation_status
