select event_id, concat(trim(activity, ' '), '-', comments) as case_type,
       if(alert_amount <= threshold_amount, 'Y', 'N') as bal_below_threshold,
       if(previous_balance is null, 'Y', 'N') as new_account
from judged_sample
