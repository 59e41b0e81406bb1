with samples as (
    select date '2024-10-28' as week_ending, clnt_no, ar_id from ${daily_sample 2024-10-31 ongoing}
    union all select date '2024-11-04', clnt_no, ar_id from ${daily_sample 2024-11-07 ongoing}
), held as (
    select 'relation' as kind, ar_id, snap_dt, clnt_no from relation_daily
    union all select 'account', ar_id, snap_dt, null from account_daily
    union all select 'deposit', ar_id, snap_dt, null from deposit_daily
    union all select 'balance', ar_id, snap_dt, null from balance_daily
), sought as (
    select distinct week_ending, ar_id from samples where ar_id is not null
), fetched as (
    select s.week_ending, h.*
    from sought s
    join held h on h.ar_id = s.ar_id and h.snap_dt between s.week_ending - 13 and s.week_ending
    where kind <> 'relation'
       or exists (select 1 from samples c where c.week_ending = s.week_ending and c.clnt_no = h.clnt_no)
), opening as (
    select distinct on (week_ending, ar_id) week_ending, ar_id, snap_dt as opening_dt, bal as opening_bal
    from sought
    join balance_daily using (ar_id)
    where snap_dt < week_ending - 13
    order by snap_dt desc
)
select week_ending, ar_id, count(distinct clnt_no) as clients,
       (count(distinct snap_dt) filter (kind = 'relation'))::int as relation_days,
       (count(distinct snap_dt) filter (kind = 'account'))::int as account_days,
       (count(distinct snap_dt) filter (kind = 'deposit'))::int as deposit_days,
       (count(distinct snap_dt) filter (kind = 'balance'))::int as balance_days,
       opening_dt, opening_bal
from sought
left join fetched using (week_ending, ar_id)
left join opening using (week_ending, ar_id)
group by week_ending, ar_id, opening_dt, opening_bal
