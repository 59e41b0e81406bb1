select event_id, partition_date, process_ts, source_ts, event_ts, activity, decision_id, client_id, account_id,
       transaction_ts, threshold_amount, alert_amount, previous_balance, account_status, processing_centre,
       account_close_ind, reason_codes,
       timezone(if(processing_centre = 'B', 'America/Vancouver', 'America/Toronto'), transaction_ts)::date
           as transaction_date,
       try_cast(regexp_extract(client_id, '^[0-9]{1,18}$') as bigint) as clnt_no,
       '00000000' || repeat('0', 7 - length(account_id)) || account_id as ar_id
from envelope_values
where feed = 'decision_feed' and event_type = 'BALANCE_ALERT'
