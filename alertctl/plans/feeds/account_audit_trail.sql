select feed, event_id, account_id, row_number() over steps as step_no, source_ts,
       (floor(epoch(source_ts)) - lag(floor(epoch(source_ts))) over steps)::bigint as seconds_since_previous,
       decision_id, alert_amount, activity, alert_sent
from (select distinct 'decision' as feed, * from parse_decision_feed
      union all by name
      select distinct 'inbox' as feed, * from parse_inbox_feed)
where account_id is not null and source_ts is not null
window steps as (partition by account_id order by source_ts, feed = 'inbox', event_id)
