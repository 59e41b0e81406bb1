select strftime(d.transaction_date, '%Y%m') as event_month, week_end as event_week_ending,
       'Payments & Banking' as lob, 'Personal Deposit Accounts' as product, d.account_id as account_number,
       case d.account_status when 'A' then 'Active' when 'N' then 'New' when 'D' then 'Dormant' else 'Other' end
           as account_status,
       d.alert_amount as balance_after_transaction, d.transaction_date, d.transaction_ts, m.event_ts as sent_ts,
       round(delay_seconds / 60, 2)::decimal(18, 2) as total_minutes,
       concat('******', d.client_id[7:9]) as client_mask, d.threshold_amount, d.decision_id,
       run_date as reporting_date
from reconcile_week r
join period_alerts d on d.event_id = r.decision_event_id
left join period_messages m on m.event_id = r.inbox_event_id
join run_period on true
where outcome in ('late', 'decision_only')
