select 'Timeliness' as control_risk, timezone('UTC', source_ts)::date as event_date,
       case alert_sent when 'true' then 'COM25' when 'false' then 'COM26' end as comment_code,
       case alert_sent when 'true' then 'Alert Sent' when 'false' then 'Alert Suppressed' end as comments,
       count(account_id) as volume, sum(alert_amount)::decimal(28, 2) as bal,
       sum(threshold_amount)::decimal(28, 2) as amount, run_date as date_completed
from period_messages
join run_period on true
group by all
