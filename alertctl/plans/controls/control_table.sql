with tested as (
    select 'Accuracy' as control_risk, 'Sample' as test_type, 'Alert001_Accuracy_Balance' as rde, comments,
           transaction_date, account_id, alert_amount, threshold_amount
    from judged_sample
    union all
    select 'Timeliness', 'Anomaly', 'Alert002_Timeliness_SLA', if(outcome = 'met_time', 'Pass', 'Potential Fail'),
           transaction_date, account_id, alert_amount, threshold_amount
    from reconcile_week where outcome in ('met_time', 'late', 'decision_only')
    union all
    select 'Completeness', 'Reconciliation', 'Alert003_Completeness_All_Clients',
           if(outcome = 'decision_only', 'Potential Fail', 'Pass'),
           transaction_date, account_id, alert_amount, threshold_amount
    from reconcile_week where outcome in ('met_time', 'late', 'decision_only')
)
select 'Consumer protection' as regulatory_name, 'Payments & Banking' as lob, 'Low-balance alerts' as report_name,
       control_risk, test_type, 'Portfolio' as test_period, 'Personal Deposit Accounts' as product_type, rde,
       '' as sub_de, '' as segment, '' as segment2, '' as segment3, '' as segment4, '' as segment5,
       '' as segment6, '' as segment7, '' as segment8, '' as segment9,
       strftime(transaction_date, '%Y%m') as segment10, 'N' as holdout_flag,
       case comments when 'Pass' then 'COM16' when 'Potential Fail' then 'COM19' end as comment_code, comments,
       count(account_id) as volume, sum(alert_amount)::decimal(28, 2) as bal,
       sum(threshold_amount)::decimal(28, 2) as amount, run_date as date_completed,
       date_trunc('week', transaction_date + 6)::date as snap_date
from tested
join run_period on true
group by all
