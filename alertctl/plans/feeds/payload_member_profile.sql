select feed, member_name, count(*) as row_count, count(*) / any_value(readable) as share,
       min(partition_date) as first_seen, max(partition_date) as last_seen
from (select feed, partition_date, readable, unnest(list_distinct(json_keys(payload))) as member_name
      from (select *, count(*) over (partition by feed) as readable
            from envelope_values where json_type(payload) = 'OBJECT'))
group by all
