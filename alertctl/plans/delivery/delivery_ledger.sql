select d.decision_id, clnt_no, ar_id, processing_centre, account_status, transaction_ts, transaction_date,
       d.threshold_amount, m.source_ts as delivered_ts,
       (floor(epoch(m.source_ts)) - floor(epoch(transaction_ts)))::bigint as delay_seconds,
       case when m.event_id is null then 'decision_only' when delay_seconds <= 1800 then 'met_time' else 'late' end
           as outcome
from first_decisions d
left join first_messages m on m.decision_id = d.decision_id
where activity = 'AlertDecision' and transaction_ts is not null
