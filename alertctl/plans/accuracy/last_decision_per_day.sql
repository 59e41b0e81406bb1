select event_id, client_id, account_id, transaction_date, transaction_ts, decision_id, activity, alert_amount,
       transaction_date in (select calendar_date from holiday_calendar) as is_holiday,
       date_trunc('week', transaction_date + 6)::date as snap_date
from sampling_frame
