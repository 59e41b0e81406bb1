-- The last decision of each client, account and local day of the period, with all its columns.
select d.*
from extract_week_decisions d
join run_period on transaction_date between period_start and week_end
qualify row_number() over (partition by client_id, account_id, transaction_date
                           order by transaction_ts desc, decision_id nulls last, event_id) = 1
