select (2 * round(delay_seconds / 120))::bigint as total_minutes, count(*) as alerts
from reconcile_week
where outcome in ('late', 'decision_only')
group by all
