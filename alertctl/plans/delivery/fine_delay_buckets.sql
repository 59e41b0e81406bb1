with edges as (
    select [1, 2, 3, 4, 5, 6, 8, 12, 18, 24, 36, 48, 72] as hours
), buckets(alert_time, from_seconds, to_seconds) as (
    select format('{:02} - Greater than {} and less than or equal to {} hours', n + 2, hours[n], hours[n + 1]),
           hours[n] * 3600::bigint + 1, hours[n + 1] * 3600::bigint
    from edges, range(1, 13) as numbers(n)
    union all values
        ('01 - Less than or equal to 30 minutes', 0, 1800),
        ('02 - Greater than 30 mins and less than or equal to 60 mins', 1801, 3600),
        ('15 - Greater than 3 days', 259201, null),
        ('15 - Less than 0 seconds', null, -1),
        ('99 - Timestamp is missing', null, null)
)
select alert_time, from_seconds, to_seconds, count(distinct decision_id) as decision_count
from buckets
left join (select * from reconcile_week where decision_event_id is not null)
  on if(alert_time like '99%', delay_seconds is null,
        delay_seconds between coalesce(from_seconds, delay_seconds) and coalesce(to_seconds, delay_seconds))
group by all
