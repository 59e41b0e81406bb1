with lags as (
    select feed, (partition_date - timezone('UTC', process_ts)::date)::int as lag_days,
           count(distinct event_id) as events, count(*) - count(distinct event_id) as repeats
    from envelope_values
    where feed <> 'preference_load'
    group by all
)
select *,
       (select sum(o.events) filter (o.lag_days <= l.lag_days) / sum(o.events)
        from lags o where o.feed = l.feed and o.lag_days is not null) as landed_share
from lags l
