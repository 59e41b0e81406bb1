select d.*
from parse_decision_feed d
join run_period
  on partition_date > period_start - 7
 and timezone('UTC', transaction_ts)::date between period_start and anchor - 1
