select transaction_date,
       case when delay_seconds < 0 then '15 - Less than 0 seconds'
            when delay_seconds <= 1800 then '01 - Less than or equal to 30 minutes'
            when delay_seconds <= 3600 then '02 - Greater than 30 mins and less than or equal to 60 mins'
            when delay_seconds <= 259200 then '03-14 - Other range'
            when delay_seconds > 259200 then '15 - Greater than 3 days'
            else '99 - Timestamp is missing' end as alert_time,
       if(outcome = 'met_time', 'P', 'F') as result,
       count(distinct decision_id) as decision_count
from reconcile_week
where outcome in ('met_time', 'late', 'decision_only')
group by all
