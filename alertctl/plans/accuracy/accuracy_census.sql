select event_id, clnt_no, ar_id, activity, transaction_date, snap_dt, correct_date, pass_flag, comments,
       fail_reason
from judged_decisions
