select event_id, partition_date, process_ts, source_ts, event_ts, decision_id, account_id, alert_amount,
       threshold_amount, alert_sent, reason_code
from envelope_values
where feed = 'inbox_feed' and event_type = 'BALANCE_ALERT'
