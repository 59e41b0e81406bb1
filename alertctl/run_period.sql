-- The dates of one run.
select date '${run_date}' as run_date,
       run_date - ((isodow(run_date) + 4) % 7)::int as anchor,
       anchor - 2 as week_end,
       if(${initial}, date '2022-06-30', week_end - 6) as period_start
