select m.*
from parse_inbox_feed m
join run_period on partition_date > period_start - 7 and timezone('UTC', source_ts)::date >= period_start
