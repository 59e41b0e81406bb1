with bad as (
    select processing_centre, floor(epoch(transaction_ts) / 3600) as hour_no, count(*) as decisions,
           count(*) filter (outcome <> 'met_time') as failures, max(delay_seconds) as max_delay
    from delivery_ledger
    group by processing_centre, hour_no
    having failures >= 2 and failures > decisions / 2
), stepped as (
    select *, hour_no - lag(hour_no) over (partition by processing_centre order by hour_no) as step from bad
), numbered as (
    select *, count(*) filter (step > 1) over (partition by processing_centre order by hour_no) as episode
    from stepped
)
select processing_centre, to_timestamp(min(hour_no) * 3600) as start_ts,
       to_timestamp(max(hour_no) * 3600 + 3600) as end_ts, count(*) as bad_hours,
       sum(decisions)::bigint as decisions, sum(failures)::bigint as failures, max(max_delay) as max_delay
from numbered
group by processing_centre, episode
