with landed as (
    select week_end - 7 * back::int as week_ending, (week_ending + 1)::timestamp at time zone 'UTC' as midnight, p.*
    from run_period, range(4) as weeks(back), (select * from preference_history) p
    where partition_date <= week_ending and client_id is not null and account is not null
), lasting as (
    (select distinct on (week_ending, client_id, account) * from landed where source_ts <= midnight
     order by source_ts desc, process_ts desc nulls last, origin = 'initial', event_id desc)
    union all
    (select distinct on (week_ending, client_id, account, source_ts) * from landed where source_ts > midnight
     order by process_ts desc nulls last, origin = 'initial', event_id desc)
)
select week_ending, client_id, account, origin, event_id, source_ts, threshold, opt_out_date, active from lasting
