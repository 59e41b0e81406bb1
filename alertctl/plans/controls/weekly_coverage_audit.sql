with tests as (
    select decision_id, count(*) as times, min(week_end) as first_tested_week
    from (select * from ${alerts_tested_on_the_day 2024-10-17 ongoing}
          union all select * from ${alerts_tested_on_the_day 2024-10-24 ongoing}
          union all select * from ${alerts_tested_on_the_day 2024-10-31 ongoing}
          union all select * from ${alerts_tested_on_the_day 2024-11-07 ongoing})
    group by all
), due as (
    select decision_id, partition_date, transaction_date + ((8 - isodow(transaction_date)) % 7)::int as due_week
    from first_decisions
    where activity = 'AlertDecision' and transaction_date between date '2024-10-08' and date '2024-11-04'
)
select decision_id, due_week, coalesce(times, 0)::int as times_tested, first_tested_week,
       case when due_week is null then 'not_due'
            when times > 1 then 'tested_repeatedly'
            when times = 1 then if(first_tested_week = due_week, 'tested', 'wrong_week')
            when partition_date > due_week + 3 then 'landed_late'
            else 'not_extracted' end as status
from due full join tests using (decision_id)
