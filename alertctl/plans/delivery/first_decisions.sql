-- The first processed row of every decision id in the whole feed.
select distinct on (decision_id) * from parse_decision_feed
where decision_id is not null
order by decision_id, process_ts nulls last, event_id
