with alerts as (
    select processing_centre, account_status, outcome <> 'met_time' as failed,
           timezone(if(processing_centre = 'B', 'America/Vancouver', 'America/Toronto'), transaction_ts) as clock,
           count(*) over () as all_decisions, count(*) filter (outcome <> 'met_time') over () as all_failures
    from delivery_ledger
), masked as (
    select if(mask & 1 > 0, processing_centre, null) as processing_centre,
           if(mask & 2 > 0, account_status, null) as account_status,
           if(mask & 4 > 0, isodow(clock)::int, null) as local_weekday,
           if(mask & 8 > 0, hour(clock)::int, null) as local_hour,
           all_decisions, all_failures, count(*) as decisions, count(*) filter (failed) as failures
    from alerts a, range(1, 15) as masks(mask)
    where (mask & 1 = 0 or a.processing_centre is not null) and (mask & 2 = 0 or a.account_status is not null)
    group by all
)
select * exclude (all_decisions, all_failures), (failures / decisions) / (all_failures / all_decisions) as lift
from masked
where failures >= 3 and 100 * failures >= all_failures
  and failures * all_decisions >= 2 * all_failures * decisions
