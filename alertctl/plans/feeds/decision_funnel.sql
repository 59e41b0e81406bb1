with landed as (
    select e.* from envelope_values e join run_period on partition_date > period_start - 7
    where feed = 'decision_feed'
), kept as (
    select * from extract_week_decisions
    qualify row_number() over (partition by decision_id, if(decision_id is null, event_id, 0)
                               order by process_ts nulls last, event_id) = 1
), reaching(step, fate, arrivals) as (
    select 1, 'unreadable_payload', count(*) from landed
    union all select 2, 'other_type', count(*) from landed where json_type(payload) = 'OBJECT'
    union all select 3, 'no_transaction_time', count(*) from landed where event_type = 'BALANCE_ALERT'
    union all select 4, 'outside_extract', count(transaction_ts) from landed where event_type = 'BALANCE_ALERT'
    union all select 5, 'duplicate', count(*) from extract_week_decisions
    union all select 6, 'not_an_alert', count(*) from kept
    union all select 7, 'outside_local_week', count(*) from kept where activity = 'AlertDecision'
    union all select 8, 'tested', count(*) from period_alerts
)
select step, fate, arrivals - lead(arrivals, 1, 0) over (order by step) as row_count
from reaching
