select outcome, days_to_recover, count(*) as alerts, count(*) filter (lowest < 0) as overdrawn
from (select decision_id, outcome, min(bal) as lowest,
             (min(snap_dt - transaction_date) filter (bal >= threshold_amount))::int as days_to_recover
      from delivery_ledger l
      left join balance_daily b on b.ar_id = l.ar_id and snap_dt between transaction_date and transaction_date + 7
      where l.ar_id is not null and threshold_amount is not null
      group by all)
group by all
