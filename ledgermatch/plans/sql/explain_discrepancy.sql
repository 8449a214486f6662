-- needs: fct_reconciliation
select tx_id, ext_id, user_id, report_date, round(cast(intent_value as decimal(28,8)), 2)::double as intent_value,
    round(abs(cast(intent_value as decimal(28,8)) - 200.00), 2)::double as distance
from fct_reconciliation
where reconciliation_status = 'intent_but_failed' and intent_value is not null
order by abs(cast(intent_value as decimal(28,8)) - 200.00), tx_id
limit 5
