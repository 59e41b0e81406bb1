select grouping(week_ending) = 1 as all_weeks, grouping(processing_centre) = 1 as all_centres,
       grouping(account_status) = 1 as all_statuses, week_ending, processing_centre, account_status,
       count(*) as decisions, count(*) filter (outcome <> 'met_time') as failures,
       count(distinct clnt_no) filter (outcome <> 'met_time') as affected_clients
from (select *, date_trunc('week', transaction_date + 6)::date as week_ending from delivery_ledger)
group by cube (week_ending, processing_centre, account_status)
having count(*) > 0
