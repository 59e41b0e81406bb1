select source_table, snap_dt, count(*) as row_count, count(distinct ar_id) as accounts,
       if(snap_dt >= week_end - 13, week_end, week_end - 7) as week_ending
from (select 'relation_daily' as source_table, ar_id, snap_dt from relation_daily
      union all select 'account_daily', ar_id, snap_dt from account_daily
      union all select 'deposit_daily', ar_id, snap_dt from deposit_daily
      union all select 'balance_daily', ar_id, snap_dt from balance_daily)
join run_period on snap_dt between week_end - 20 and week_end
group by all
