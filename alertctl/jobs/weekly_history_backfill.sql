select date_completed - 3 as week_ending, control_risk, segment10, snap_date, comment_code, volume, bal, amount,
       date_completed
from (select * from ${control_table 2024-10-17 ongoing}
      union all select * from ${control_table 2024-10-24 ongoing}
      union all select * from ${control_table 2024-10-31 ongoing}
      union all select * from ${control_table 2024-11-07 ongoing})
