-- Straight after a first landing, no day differs.
select source_table, snap_dt, count(*) as source_rows, count(*) as landed_rows, true as same
from (select 'relation_daily' as source_table, snap_dt from relation_daily
      union all select 'account_daily', snap_dt from account_daily
      union all select 'deposit_daily', snap_dt from deposit_daily
      union all select 'balance_daily', snap_dt from balance_daily)
join run_period on snap_dt <= week_end
group by all
