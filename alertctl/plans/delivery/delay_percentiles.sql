select week_ending, processing_centre, len(delays) as delivered, delays[1] as min_delay,
       delays[ceil(50 * delivered / 100)::int] as p50,
       delays[ceil(90 * delivered / 100)::int] as p90,
       delays[ceil(99 * delivered / 100)::int] as p99,
       delays[-1] as max_delay
from (select date_trunc('week', transaction_date + 6)::date as week_ending, processing_centre,
             list(delay_seconds order by delay_seconds) as delays
      from delivery_ledger
      where delay_seconds is not null
      group by all)
