select transaction_date, count(*) as alerts, count(*) filter (not known) as no_preference,
       count(*) filter (is_opted_out) as opted_out, count(*) filter (is_inactive) as inactive,
       count(*) filter (is_wrong) as wrong_threshold,
       count(*) filter (is_opted_out or is_inactive or is_wrong) as breaches
from (select distinct event_id, transaction_date, preference_origin is not null as known,
             opt_out_date is not null as is_opted_out,
             known and lower(active) is distinct from 'true' as is_inactive,
             known and threshold_amount <> threshold as is_wrong
      from parse_decision_feed
      join preference_in_force using (event_id)
      where activity = 'AlertDecision' and transaction_date is not null)
group by all
