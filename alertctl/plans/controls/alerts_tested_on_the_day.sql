-- The decision ids that a run tests when it sees only the rows landed by its run date.
select decision_id, week_end
from (select * from extract_week_decisions join run_period on partition_date <= run_date
      where decision_id is not null
      qualify row_number() over (partition by decision_id order by process_ts nulls last, event_id) = 1)
where activity = 'AlertDecision' and transaction_date between period_start and week_end
