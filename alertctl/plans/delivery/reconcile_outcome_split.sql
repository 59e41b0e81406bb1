with messages as (
    select *, timezone('America/Toronto', source_ts)::date as inbox_date
    from parse_inbox_feed
    qualify row_number() over (partition by decision_id, if(decision_id is null, event_id, 0)
                               order by process_ts nulls last, event_id) = 1
), sorted as (
    select case when m.event_id is null then 'decision_only'
                when floor(epoch(m.source_ts)) - floor(epoch(d.transaction_ts)) <= 1800 then 'met_time'
                when d.event_id is not null then 'late'
                when inbox_date is null then 'remaining'
                when inbox_date > week_end then 'buffer'
                when inbox_date > period_start then 'inbox_only'
                else 'utc_issue' end as found
    from period_alerts d
    full join messages m on d.decision_id = m.decision_id
    join run_period on true
)
select outcome, count(found) as row_count
from (select unnest(['met_time', 'late', 'decision_only', 'inbox_only', 'utc_issue', 'buffer', 'remaining'])
             as outcome)
left join sorted on found = outcome
group by outcome
