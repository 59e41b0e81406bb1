select distinct on (week_ending, ar_id) week_ending, ar_id, snap_dt as last_dt, bal as last_bal
from (select week_end - 7 * back::int as week_ending from run_period, range(4) as weeks(back))
join balance_daily on snap_dt <= week_ending
order by snap_dt desc
