with failed as (
    select event_id, transaction_date from accuracy_census where comments = 'Potential Fail'
), days as (
    select transaction_date, stratum_size, count(*) as sample_size,
           count(*) filter (event_id in (select event_id from failed)) as sample_failures
    from daily_sample
    group by transaction_date, stratum_size
)
select transaction_date, stratum_size, sample_size, sample_failures, stratum_size * p as estimated_failures,
       if(sample_size = stratum_size, 0,
          stratum_size * sqrt((1 - sample_size / stratum_size) * p * (1 - p) / (sample_size - 1))) as standard_error,
       (select count(*) from failed where failed.transaction_date = d.transaction_date) as actual_failures
from (select *, sample_failures / sample_size as p from days) d
