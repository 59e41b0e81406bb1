select feed,
       case when json_type(payload) is distinct from 'OBJECT' then 'bad_payload'
            when event_type is distinct from 'BALANCE_ALERT' then 'other_type'
            when json_type(header) is distinct from 'OBJECT' then 'bad_header'
            when process_ts is null or source_ts is null
              or (feed = 'decision_feed' and transaction_ts is null) then 'bad_time'
            when if(feed like 'preference%', client_id is null or (account is null and account_id is null),
                    decision_id is null) then 'no_key'
            when (threshold_amount_text is not null and threshold_amount is null)
              or (alert_amount_text is not null and alert_amount is null)
              or (previous_balance_text is not null and previous_balance is null)
              or (threshold_text is not null and threshold is null) then 'bad_amount'
            else 'valid' end as status,
       count(*) as row_count
from envelope_values
group by all
