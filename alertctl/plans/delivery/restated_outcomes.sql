with cut as (
    select week_end - 7 as cut_off from run_period
), early_decisions as (
    select distinct on (decision_id) * from parse_decision_feed join cut on partition_date <= cut_off
    where decision_id is not null
    order by decision_id, process_ts nulls last, event_id
), early_messages as (
    select distinct on (decision_id) * from parse_inbox_feed join cut on partition_date <= cut_off
    order by decision_id, process_ts nulls last, event_id
), earlier as (
    select d.decision_id,
           case when m.event_id is null then 'decision_only'
                when floor(epoch(m.source_ts)) - floor(epoch(transaction_ts)) <= 1800 then 'met_time'
                else 'late' end as earlier_outcome
    from early_decisions d
    left join early_messages m on m.decision_id = d.decision_id
    where activity = 'AlertDecision' and transaction_date <= d.cut_off
), latest as (
    select decision_id, outcome as final_outcome from delivery_ledger join cut on transaction_date <= cut_off
)
select decision_id, earlier_outcome, final_outcome,
       case when earlier_outcome is null then 'added' when final_outcome is null then 'removed' else 'changed' end
           as change
from earlier full join latest using (decision_id)
where earlier_outcome is distinct from final_outcome
