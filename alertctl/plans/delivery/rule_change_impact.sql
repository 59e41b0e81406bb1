with rule_sets(side, level, region) as (
    values ('old', 1800, 'QC'), ('new', 120, 'BC')
), alerts as (
    select d.event_id, processing_centre, transaction_ts, m.event_id is not null as delivered,
           floor(epoch(m.source_ts)) - floor(epoch(transaction_ts)) as delay
    from (select * from extract_week_decisions
          qualify row_number() over (partition by decision_id, if(decision_id is null, event_id, 0)
                                     order by process_ts nulls last, event_id) = 1) d
    left join period_messages m using (decision_id)
    where d.activity = 'AlertDecision'
), days_off as (
    select distinct side, unnest([holiday_dt, holiday_dt + 1]) as transaction_date, true as listed
    from holidays join run_period on snap_dt = date_trunc('month', run_date)::date - 1, rule_sets
    where holiday_dt between date '2021-11-01' and run_date
      and (holiday_typ = 'F' or (holiday_typ = 'P' and subcntry_cd in ('ON', region)))
), dated as (
    select *, timezone(case when processing_centre = 'B' then 'America/Vancouver'
                            when side = 'new' and processing_centre = 'P' then 'America/Winnipeg'
                            when side = 'new' and processing_centre = 'A' then 'America/Halifax'
                            else 'America/Toronto' end, transaction_ts)::date as transaction_date
    from alerts, rule_sets
), judged as (
    select side, event_id, transaction_date,
           case when not delivered then 'decision_only' when delay <= level then 'met_time' else 'late' end as outcome,
           case when delay < 0 then '15 - Less than 0 seconds'
                when delay <= level then format('01 - Less than or equal to {} minutes', level // 60)
                when delay <= 3600
                    then format('02 - Greater than {} mins and less than or equal to 60 mins', level // 60)
                when delay <= 259200 then '03-14 - Other range'
                when delay > 259200 then '15 - Greater than 3 days'
                else '99 - Timestamp is missing' end as alert_time,
           listed is not null as is_holiday
    from dated left join days_off using (side, transaction_date)
    join run_period on transaction_date between period_start and week_end
)
select o.transaction_date as old_transaction_date, o.outcome as old_outcome, o.alert_time as old_alert_time,
       o.is_holiday as old_is_holiday, n.transaction_date as new_transaction_date, n.outcome as new_outcome,
       n.alert_time as new_alert_time, n.is_holiday as new_is_holiday, count(*) as alerts
from (select * from judged where side = 'old') o
full join (select * from judged where side = 'new') n using (event_id)
group by all
