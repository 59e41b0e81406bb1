select decision_id, first(event_id order by process_ts nulls last, event_id) as kept_event_id,
       count(*) as row_count,
       concat_ws(',',
                 if(count(distinct [activity]) > 1, 'activity', null),
                 if(count(distinct [client_id]) > 1, 'client_id', null),
                 if(count(distinct [account_id]) > 1, 'account_id', null),
                 if(count(distinct [transaction_ts]) > 1, 'transaction_ts', null),
                 if(count(distinct [alert_amount]) > 1, 'alert_amount', null),
                 if(count(distinct [threshold_amount]) > 1, 'threshold_amount', null)) as conflicts
from extract_week_decisions
where decision_id is not null
group by decision_id
having conflicts <> ''
