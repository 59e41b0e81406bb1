with lone as (
    select * from period_messages
    where event_id in (select inbox_event_id from reconcile_week where decision_event_id is null)
), lost as (
    select * from period_alerts
    where event_id in (select decision_event_id from reconcile_week where outcome = 'decision_only')
)
select d.event_id as decision_event_id, count(m.event_id) as candidates,
       first(m.event_id order by floor(epoch(m.source_ts)), m.event_id) as inbox_event_id,
       min(floor(epoch(m.source_ts)) - floor(epoch(d.transaction_ts)))::bigint as delay_seconds
from lost d
left join lone m
  on m.account_id = d.account_id and m.alert_amount = d.alert_amount
 and floor(epoch(m.source_ts)) - floor(epoch(d.transaction_ts)) between 0 and 259200
group by all
