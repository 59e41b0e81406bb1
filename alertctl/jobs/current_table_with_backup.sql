select table_role, control_risk, segment10, snap_date, comment_code, volume, bal, amount, date_completed
from (select 'current' as table_role, * from ${control_table 2024-11-07 ongoing}
      union all select 'backup', * from ${control_table 2024-10-31 initial})
