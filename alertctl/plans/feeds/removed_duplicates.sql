select feed, decision_id, event_id, process_ts, first_value(event_id) over copies as kept_event_id
from (select 'decision' as feed, * from extract_week_decisions
      union all by name
      select 'inbox' as feed, * from extract_week_inbox)
window copies as (partition by feed, decision_id, if(decision_id is null, event_id, 0)
                  order by process_ts nulls last, event_id)
qualify row_number() over copies > 1
