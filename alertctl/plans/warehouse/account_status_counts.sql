select snap_dt, account_status, count(*) as accounts, count(*) filter (deceased) as deceased,
       count(*) filter (closed_restraint) as closed_restraint
from deposit_states
group by snap_dt, account_status
