select clnt_no, ar_id, snap_dt, reltn_typ, dep_acct_sts, bal, bal_yesterday,
       acct_status, relationship_type, deceased_status, closed_status
from account_population
where ar_id in (select ar_id from daily_sample) and clnt_no in (select clnt_no from daily_sample)
