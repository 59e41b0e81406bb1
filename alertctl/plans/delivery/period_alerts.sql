-- The first processed version of each of the run's decisions, if it is an alert of the period.
select kept.*
from (select * from extract_week_decisions
      qualify row_number() over (partition by decision_id, if(decision_id is null, event_id, 0)
                                 order by process_ts nulls last, event_id) = 1) kept
join run_period on transaction_date between period_start and week_end
where activity = 'AlertDecision'
