select m.event_id, m.decision_id, m.account_id, m.source_ts, r.inbox_date, m.alert_amount, m.threshold_amount,
       m.alert_sent, m.reason_code, week_end as week_ending
from reconcile_week r
join period_messages m on m.event_id = r.inbox_event_id
join run_period on true
where outcome = 'inbox_only'
