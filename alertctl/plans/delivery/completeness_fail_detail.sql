select * exclude (transaction_ts, sent_ts, total_minutes)
from timeliness_fail_detail
where total_minutes is null
