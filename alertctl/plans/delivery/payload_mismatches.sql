select decision_id,
       d.account_id is distinct from m.account_id as account_differs,
       d.alert_amount is distinct from m.alert_amount as amount_differs,
       d.threshold_amount is distinct from m.threshold_amount as threshold_differs,
       m.alert_amount::decimal(27, 2) - d.alert_amount as amount_gap
from first_decisions d
join first_messages m using (decision_id)
where decision_id in (select decision_id from delivery_ledger)
  and (account_differs or amount_differs or threshold_differs)
