select partition_date as run_date,
       run_date - ((isodow(run_date) + 4) % 7)::int as anchor,
       anchor - 2 as week_end,
       anchor - 8 as week_start,
       anchor - 15 as partition_after,
       anchor - 15 as first_snapshot,
       date_trunc('month', run_date)::date - 1 as month_end,
       greatest(anchor - 180, date '2022-06-30') as floor_start,
       date_trunc('week', run_date + 6)::date as reporting_monday,
       strftime(week_end, '%Y%m%d') as week_key,
       strftime(run_date, '%Y%m') as month_key
from (select partition_date from decision_feed
      union select partition_date from inbox_feed
      union select partition_date from preference_feed)
