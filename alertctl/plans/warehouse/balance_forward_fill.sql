select ar_id, filled_dt as snap_dt, arg_max(bal, b.snap_dt) as bal, max(b.snap_dt) as observed_dt,
       min(filled_dt - b.snap_dt)::int as days_stale
from balance_daily b
join (select week_end - unnest(range(14))::int as filled_dt from run_period) on b.snap_dt <= filled_dt
where b.bal is not null
group by ar_id, filled_dt
