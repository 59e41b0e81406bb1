select event_id, clnt_no, ar_id, activity, transaction_date, pass_flag, comment_code, comments
from judged_sample
