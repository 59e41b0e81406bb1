-- The first processed version of each of the run's inbox messages.
select * from extract_week_inbox
qualify row_number() over (partition by decision_id, if(decision_id is null, event_id, 0)
                           order by process_ts nulls last, event_id) = 1
