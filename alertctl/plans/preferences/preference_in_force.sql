select d.event_id, p.origin as preference_origin, p.event_id as preference_event_id,
       p.source_ts as preference_ts, coalesce(p.threshold, 100) as threshold, p.opt_out_date, p.active
from parse_decision_feed d
left join preference_history p
  on p.client_id = d.client_id and p.account = right(d.account_id, 7) and p.source_ts <= d.transaction_ts
qualify row_number() over (
    partition by d.event_id
    order by p.source_ts desc, p.process_ts desc nulls last, p.origin = 'initial', p.event_id desc) = 1
