with members as (
    select unnest(case outcome
               when 'met_time' then ['timeliness_all', 'completeness_all']
               when 'late' then ['timeliness_all', 'completeness_all', 'timeliness_fails', outcome]
               when 'decision_only'
                   then ['timeliness_all', 'completeness_all', 'timeliness_fails', 'completeness_fails', outcome]
               when 'buffer' then []
               else [outcome] end) as review_set,
           coalesce(decision_event_id, inbox_event_id) as event_id, decision_id
    from reconcile_week
    union all select 'accuracy', event_id, decision_id from judged_sample
)
select review_set,
       (row_number() over (partition by review_set
                           order by md5(concat_ws('|', 42, review_set, event_id))))::int as draw_no,
       count(*) over (partition by review_set) as set_size, event_id, decision_id
from members
qualify draw_no <= 25
