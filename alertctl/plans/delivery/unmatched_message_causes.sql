select r.inbox_event_id, r.decision_id, r.outcome,
       case when r.decision_id is null then 'no_id'
            when d.event_id is null then 'unknown_id'
            when d.activity = 'AlertSuppression' then 'suppressed'
            when d.activity is distinct from 'AlertDecision' then 'other_activity'
            when d.transaction_ts is null then 'no_transaction_time'
            when d.transaction_date not between period_start and week_end then 'other_week'
            else 'not_extracted' end as cause,
       d.transaction_date
from reconcile_week r
left join first_decisions d on d.decision_id = r.decision_id
join run_period on true
where r.decision_event_id is null
