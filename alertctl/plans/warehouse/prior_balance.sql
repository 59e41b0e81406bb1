select a.ar_id, a.snap_dt, today.bal, earlier.snap_dt as prior_dt, coalesce(earlier.bal, 0) as bal_yesterday
from (select distinct ar_id, snap_dt from account_daily) a
left join (select distinct * from balance_daily) today on today.ar_id = a.ar_id and today.snap_dt = a.snap_dt
asof left join balance_daily earlier on earlier.ar_id = a.ar_id and a.snap_dt > earlier.snap_dt
