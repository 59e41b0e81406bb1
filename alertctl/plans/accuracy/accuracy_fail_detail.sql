select strftime(transaction_date, '%Y%m') as event_month, week_end as event_week_ending,
       'Payments & Banking' as lob, 'Personal Deposit Accounts' as product, ar_id as account_number,
       account_status, alert_amount as balance_after_transaction, transaction_date, activity as decision,
       '******' || client_id[7:9] as client_mask, threshold_amount, decision_id, run_date as reporting_date,
       previous_balance, fail_reason
from judged_sample
join run_period on true
where comments = 'Potential Fail'
