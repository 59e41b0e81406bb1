with on_file as (
    select clnt_no, ar_id, snap_dt
    from relation_daily
    join account_daily using (ar_id, snap_dt)
    join run_period on snap_dt between week_end - 13 and week_end
)
select event_id, clnt_no, ar_id, transaction_date, min(snap_dt) as fallback_snap_dt,
       min(snap_dt) filter (snap_dt > transaction_date) as next_snap_dt,
       case when count(snap_dt) = 0 then 'unknown' when bool_and(snap_dt > transaction_date) then 'new' else 'gap' end
           as kind
from sampling_frame
left join on_file using (clnt_no, ar_id)
group by event_id, clnt_no, ar_id, transaction_date
having count(*) filter (snap_dt = transaction_date) = 0
