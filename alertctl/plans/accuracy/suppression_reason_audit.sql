with suppressed as (
    select c.clnt_no, comments = 'Potential Fail' as failed,
           list_distinct([nullif(trim(piece, ' '), '') for piece in string_split(coalesce(reason_codes, ''), ',')])
               as codes
    from accuracy_census c
    join (select distinct event_id, reason_codes from parse_decision_feed) using (event_id)
    where activity = 'AlertSuppression'
)
select reason_code, count(*) as suppressions, count(*) filter (failed) as failures,
       count(*) filter (failed and len(codes) <= 1) as sole_failures,
       count(distinct clnt_no) filter (failed) as affected_clients
from (select *, unnest(if(len(codes) = 0, [null], codes)) as reason_code from suppressed)
group by all
