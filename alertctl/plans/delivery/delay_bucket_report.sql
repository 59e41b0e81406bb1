select alert_time, sum(decision_count)::bigint as decision_count
from delay_buckets_by_day
group by all
