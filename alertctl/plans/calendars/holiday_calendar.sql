with listed as (
    select holiday_dt
    from holidays
    join run_period
      on snap_dt = date_trunc('month', run_date)::date - 1 and holiday_dt between date '2021-11-01' and run_date
    where holiday_typ = 'F' or (holiday_typ = 'P' and subcntry_cd in ('ON', 'QC'))
)
select calendar_date, calendar_date not in (select holiday_dt from listed) as day_after_only
from (select holiday_dt as calendar_date from listed union select holiday_dt + 1 from listed)
