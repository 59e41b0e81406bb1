select distinct if(feed = 'preference_load', 'initial', 'ongoing') as origin, event_id, partition_date,
       process_ts, source_ts, event_ts, client_id,
       right(if(feed = 'preference_load', account, coalesce(account_id, account)), 7) as account,
       send_alert_eligible, active, threshold, opt_out_date, product_type
from envelope_values
where event_type = 'BALANCE_ALERT'
  and (feed = 'preference_feed' or (feed = 'preference_load' and partition_date = date '2022-03-24'))
