select ar_id, clnt_no, reltn_typ, dep_acct_sts, msg_cd1, msg_cd2, msg_cd3, msg_cd4, msg_cd5,
       acct_status, relationship_type, deceased_status, closed_status, account_close_ind, decision_id, activity,
       'BALANCE_ALERT' as alert_type, transaction_date, threshold, opt_out_date, alert_amount, previous_balance,
       comments
from judged_sample
