-- The judged decisions that are their client's and account's earliest in the sample.
select * from judged_decisions
where event_id in (select first(event_id order by transaction_ts, decision_id nulls last, event_id)
                   from sampling_frame
                   where event_id in (select event_id from daily_sample)
                   group by clnt_no, ar_id)
