select *, right(account_id, 7) as account
from (select d.event_id, d.decision_id, d.ar_id, m.event_id as inbox_event_id, m.source_ts as inbox_ts,
             m.alert_sent, m.reason_code, if(m.event_id is null, d.account_id, m.account_id) as account_id
      from sampling_frame d
      left join extract_week_inbox m on m.decision_id = d.decision_id
      where d.event_id in (select event_id from daily_sample))
