select snap_dt, count(on_file) as accounts,
       count(on_file) filter (related is null) as no_relation,
       count(on_file) filter (deposited is null) as no_deposit,
       count(on_file) filter (blank is null) as no_balance,
       count(on_file) filter (blank) as null_balance,
       count(*) - count(on_file) as orphans
from (select distinct ar_id, snap_dt, true as on_file from account_daily)
full join (select distinct ar_id, snap_dt, true as related from relation_daily) using (ar_id, snap_dt)
full join (select distinct ar_id, snap_dt, true as deposited from deposit_daily) using (ar_id, snap_dt)
full join (select distinct ar_id, snap_dt, bal is null as blank from balance_daily) using (ar_id, snap_dt)
group by all
