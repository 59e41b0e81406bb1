with stepped as (
    select *, snap_dt - lag(snap_dt)
              over (partition by ar_id, dep_acct_sts, deceased, closed_restraint order by snap_dt) as step
    from deposit_states
), numbered as (
    select *, count(*) filter (step is distinct from 1) over (partition by ar_id order by snap_dt) as span
    from stepped
)
select ar_id, min(snap_dt) as first_dt, max(snap_dt) as last_dt, count(*)::int as day_count,
       dep_acct_sts, deceased, closed_restraint
from numbered
group by ar_id, span, dep_acct_sts, deceased, closed_restraint
