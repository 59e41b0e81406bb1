select r.*, a.* exclude (ar_id, snap_dt),
       s.* exclude (ar_id, snap_dt, account_status, deceased, closed_restraint), b.bal, b.bal_yesterday,
       if(dep_acct_sts between 0 and 6, 'Valid Status', 'Invalid Status') as acct_status,
       if(reltn_typ in (4, 5, 6), 'Invalid Relationship type', 'Valid Relationship type') as relationship_type,
       if(deceased, 'Invalid - deceased restraint', 'Valid - non-deceased') as deceased_status,
       if(closed_restraint, 'Invalid - Closed restraint', 'Valid - non-closed') as closed_status
from (select distinct on (clnt_no, ar_id, snap_dt) * from relation_daily
      order by reltn_typ nulls last, prmry_clnt_ind nulls last, clnt_typ nulls last) r
join (select distinct * from account_daily) a on a.ar_id = r.ar_id and a.snap_dt = r.snap_dt
join prior_balance b on b.ar_id = r.ar_id and b.snap_dt = r.snap_dt
left join deposit_states s on s.ar_id = r.ar_id and s.snap_dt = r.snap_dt
join run_period on r.snap_dt between week_end - 13 and week_end
