select activity, account_status, pass_flag, comments, count(distinct ar_id) as ar_id_count
from judged_sample
where activity in ('AlertDecision', 'AlertSuppression')
group by all
