select feed, copies, count(*) as id_count,
       100 * count(*) / sum(count(*)) over (partition by feed) as pct,
       (sum(count(*)) over (partition by feed order by copies))::bigint as cum_id_count,
       100 * cum_id_count / sum(count(*)) over (partition by feed) as cum_pct
from (select 'decision' as feed, decision_id, count(*) as copies from extract_week_decisions group by all
      union all
      select 'inbox', decision_id, count(*) from extract_week_inbox group by all)
where decision_id is not null
group by feed, copies
