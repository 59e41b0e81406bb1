-- Every final decision that has a snapshot, with its preference, its snapshot and its verdict.
with cases as (
    select d.* exclude (account_status), p.threshold, p.opt_out_date, s.* exclude (clnt_no, ar_id),
           coalesce(labelled.account_status, 'Unknown') as account_status,
           if(s.snap_dt = d.transaction_date, 'Y', 'N') as correct_date,
           acct_status ^@ 'Invalid' or relationship_type ^@ 'Invalid' or deceased_status ^@ 'Invalid'
               or closed_status ^@ 'Invalid' or p.opt_out_date is not null as barred,
           (bal_yesterday > p.threshold and bal < p.threshold) is true as breached
    from sampling_frame d
    join preference_in_force p on p.event_id = d.event_id
    join account_population s on s.clnt_no = d.clnt_no and s.ar_id = d.ar_id
    left join deposit_states labelled on labelled.ar_id = s.ar_id and labelled.snap_dt = s.snap_dt
    qualify row_number() over (partition by d.event_id order by correct_date desc, s.snap_dt) = 1
), flagged as (
    select *,
           case when activity = 'AlertDecision' and not barred and breached
                     and coalesce(account_close_ind, 'false') = 'false' then 'Y'
                when activity = 'AlertSuppression'
                     and (barred or bal_yesterday <= threshold or account_close_ind = 'true') then 'Y'
                else if(correct_date = 'Y', 'N', 'X') end as pass_flag
    from cases
), commented as (
    select *,
           case when activity = 'AlertDecision' and pass_flag = 'Y'
                     and previous_balance >= threshold_amount and alert_amount < threshold_amount then 'Pass'
                when activity = 'AlertSuppression' and pass_flag = 'Y' then 'Pass'
                when activity = 'AlertSuppression' and pass_flag = 'N'
                     and (previous_balance < threshold_amount
                          or (previous_balance > threshold_amount and alert_amount < threshold_amount)) then 'Pass'
                when activity in ('AlertDecision', 'AlertSuppression') then 'Potential Fail' end as comments
    from flagged
)
select *, case comments when 'Pass' then 'COM16' when 'Potential Fail' then 'COM19' end as comment_code,
       case when comments is distinct from 'Potential Fail' then null
            when activity = 'AlertSuppression' then 'Required Alert'
            when not breached then 'Threshold not breached'
            when acct_status ^@ 'Invalid' then 'Invalid status'
            when relationship_type ^@ 'Invalid' then 'Invalid Relationship Type'
            when deceased_status ^@ 'Invalid' then 'Deceased'
            when closed_status ^@ 'Invalid' then 'Closed account'
            when opt_out_date is not null then 'Opted out'
            when account_close_ind <> 'false' then 'Closing account' end as fail_reason
from commented
