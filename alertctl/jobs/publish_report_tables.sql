select report, row_count, total::decimal(28, 2) as control_total
from (select 'weekly_control_run' as report, count(*) as row_count, sum(bal) as total from control_table
      union all
      select 'delay_bucket_report', count(*), sum(decision_count)::bigint from delay_bucket_report
      union all
      select 'completeness_fail_detail', count(*), sum(balance_after_transaction) from completeness_fail_detail
      union all
      select 'timeliness_fail_detail', count(*), sum(balance_after_transaction) from timeliness_fail_detail
      union all
      select 'accuracy_fail_detail', count(*), sum(balance_after_transaction) from accuracy_fail_detail)
