with holders as (
    select clnt_no::text as client_id, right(ar_id, 7) as account, count(*) as held,
           count(*) filter (concat_ws('|', '', acct_status, relationship_type, deceased_status, closed_status)
                            not like '%|Invalid%') as eligible
    from (select distinct on (clnt_no, ar_id) * from account_population order by snap_dt desc)
    group by all
), settings as (
    select distinct on (client_id, account) client_id, account, origin, event_id, opt_out_date
    from preference_history
    join run_period on source_ts <= (week_end + 1)::timestamp at time zone 'UTC'
    where client_id is not null and account is not null
    order by source_ts desc, process_ts desc nulls last, origin = 'initial', event_id desc
)
select client_id, account, coalesce(held, 0) as holdings, coalesce(eligible, 0) as eligible_holdings,
       origin as preference_origin, event_id as preference_event_id,
       case when held is null then 'orphan' when eligible = 0 then 'ineligible'
            when event_id is null then 'no_setting' when held > 1 then 'ambiguous'
            when opt_out_date is not null then 'opted_out' else 'enrolled' end as status
from holders
full join settings using (client_id, account)
