select clnt_no, ar_id, event_id, decision_id, activity, transaction_date, snap_dt, correct_date, bal,
       bal_yesterday, acct_status, relationship_type, deceased_status, closed_status, threshold, opt_out_date
from judged_sample
