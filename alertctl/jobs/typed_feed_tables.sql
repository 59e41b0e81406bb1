select feed, min(partition_date) as first_day, max(partition_date) as last_day, count(*) as row_count
from envelope_values
join run_period on partition_date < run_date
where feed in ('decision_feed', 'inbox_feed') and event_type = 'BALANCE_ALERT'
group by all
