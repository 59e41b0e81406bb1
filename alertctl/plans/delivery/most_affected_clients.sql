select week_ending,
       (row_number() over (partition by week_ending order by failures desc, missing desc, clnt_no))::int as place,
       clnt_no, decisions, failures, missing, accounts
from (select date_trunc('week', transaction_date + 6)::date as week_ending, clnt_no, count(*) as decisions,
             count(*) filter (outcome <> 'met_time') as failures,
             count(*) filter (outcome = 'decision_only') as missing,
             count(distinct ar_id) filter (outcome <> 'met_time') as accounts
      from delivery_ledger
      group by all)
where clnt_no is not null and failures > 0
qualify place <= 20
