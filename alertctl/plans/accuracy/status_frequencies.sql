with scoped as (
    select 'sample' as scope, dep_acct_sts, acct_status from judged_sample
    union all select 'population', dep_acct_sts, acct_status from account_population
), counted as (
    select scope, 'dep_acct_sts' as variable, dep_acct_sts::text as level, dep_acct_sts as code,
           count(*) as frequency
    from scoped where dep_acct_sts is not null group by all
    union all select scope, 'acct_status', acct_status, 0, count(*) from scoped group by all
)
select scope, variable, level, frequency,
       100 * frequency / sum(frequency) over (partition by scope, variable) as pct,
       (sum(frequency) over (partition by scope, variable order by code, level))::bigint as cum_frequency,
       100 * cum_frequency / sum(frequency) over (partition by scope, variable) as cum_pct
from counted
