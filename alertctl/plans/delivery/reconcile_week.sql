select d.event_id as decision_event_id, m.event_id as inbox_event_id,
       coalesce(d.decision_id, m.decision_id) as decision_id,
       if(d.event_id is null, m.account_id, d.account_id) as account_id,
       d.transaction_date,
       timezone(if(processing_centre = 'B', 'America/Vancouver', 'America/Toronto'), m.source_ts)::date
           as inbox_date,
       (floor(epoch(m.source_ts)) - floor(epoch(d.transaction_ts)))::bigint as delay_seconds,
       d.alert_amount, d.threshold_amount,
       case when m.event_id is null then 'decision_only'
            when d.event_id is not null then if(delay_seconds <= 1800, 'met_time', 'late')
            when inbox_date > week_end then 'buffer'
            when inbox_date > period_start then 'inbox_only'
            else 'utc_issue' end as outcome
from period_alerts d
full join period_messages m on d.decision_id = m.decision_id
join run_period on true
