-- The first processed message of every decision id in the whole feed.
select distinct on (decision_id) * from parse_inbox_feed
where decision_id is not null
order by decision_id, process_ts nulls last, event_id
