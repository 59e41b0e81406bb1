with instants as (
    select client_id, account, source_ts, coalesce(threshold, 100) as threshold,
           opt_out_date is not null as opted_out
    from preference_history
    where client_id is not null and account is not null and source_ts is not null
    qualify row_number() over (partition by client_id, account, source_ts
                               order by process_ts desc nulls last, origin = 'initial', event_id desc) = 1
), islands as (
    select *, row_number() over (partition by client_id, account order by source_ts)
            - row_number() over (partition by client_id, account, threshold, opted_out order by source_ts) as island
    from instants
)
select client_id, account, min(source_ts) as valid_from,
       lead(min(source_ts)) over (partition by client_id, account order by min(source_ts)) as valid_to,
       threshold, opted_out, count(*) as saves
from islands
group by client_id, account, threshold, opted_out, island
