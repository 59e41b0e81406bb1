select low.ar_id, min(low.snap_dt) as first_dt, max(low.snap_dt) as last_dt, count(*) as low_days,
       min(low.bal) as lowest_bal, high.snap_dt as recovered_dt
from (select distinct * from balance_daily where bal < 100) low
asof left join (select * from balance_daily where bal >= 100) high
  on high.ar_id = low.ar_id and low.snap_dt < high.snap_dt
group by all
