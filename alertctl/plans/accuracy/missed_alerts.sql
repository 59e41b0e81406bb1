with subscribed as (
    select s.*, coalesce(p.threshold, 100) as threshold, p.opt_out_date
    from account_population s
    join run_period on snap_dt >= period_start
    join preference_history p
      on p.client_id = s.clnt_no::text and p.account = right(s.ar_id, 7)
     and timezone('UTC', p.source_ts) <= s.snap_dt::timestamp
    qualify row_number() over (
        partition by clnt_no, ar_id, snap_dt
        order by p.source_ts desc, p.process_ts desc nulls last, p.origin = 'initial', p.event_id desc) = 1
)
select s.clnt_no, s.ar_id, snap_dt, threshold, bal_yesterday, bal,
       count(distinct d.event_id) filter (d.activity = 'AlertSuppression') as suppressions
from subscribed s
left join parse_decision_feed d on d.clnt_no = s.clnt_no and d.ar_id = s.ar_id and d.transaction_date = s.snap_dt
where opt_out_date is null and bal_yesterday > threshold and threshold > bal
  and acct_status ^@ 'Valid' and relationship_type ^@ 'Valid'
  and deceased_status ^@ 'Valid' and closed_status ^@ 'Valid'
group by s.clnt_no, s.ar_id, snap_dt, threshold, bal_yesterday, bal
having count(*) filter (d.activity = 'AlertDecision') = 0
