with landed as (
    select 'decision_feed' as feed, partition_date
    from decision_feed join run_period on partition_date > period_start - 7
    union all select 'inbox_feed', partition_date from inbox_feed join run_period on partition_date > period_start - 7
    union all select 'preference_load', partition_date from preference_load where partition_date = date '2022-03-24'
), taken as (
    select 'decision_feed' as feed, partition_date from extract_week_decisions
    union all select 'inbox_feed', partition_date from extract_week_inbox
    union all select 'preference_load', partition_date from preference_history where origin = 'initial'
)
select feed, partition_date, row_count, coalesce(extracted, 0) as extracted
from (select feed, partition_date, count(*) as row_count from landed group by all)
left join (select feed, partition_date, count(*) as extracted from taken group by all) using (feed, partition_date)
