with daily as (
    select processing_centre, transaction_date, count(*) as decisions,
           count(*) filter (outcome = 'met_time') as in_time,
           count(*) filter (outcome = 'late') as late,
           count(*) filter (outcome = 'decision_only') as missing
    from delivery_ledger
    group by all
)
select *, in_time / decisions as in_time_rate,
       (select sum(w.in_time) / sum(w.decisions) from daily w
        where w.processing_centre is not distinct from d.processing_centre
          and d.transaction_date - w.transaction_date between 0 and 6) as rate_7d,
       transaction_date in (select calendar_date from holiday_calendar) as is_holiday
from daily d
