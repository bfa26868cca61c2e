"""DuckDB SQL equivalents of the event totals queries."""

from meterlake.queries.common_sql import DAILY_COUNTS, EVENT_TOTALS, YEAR_DAYS

DAILY_GOLD_SELECT = """
SELECT t.name AS tenant, strftime(days.date, '%Y-%m-%d') AS date, coalesce(e.events, 0) AS total_events
FROM tenant t JOIN days ON true LEFT JOIN event_totals e ON e.tenant_key = t.id AND e.date = days.date"""

EVENT_TOTALS_TO_GOLD = f"WITH {EVENT_TOTALS}, days AS (SELECT DATE '2023-02-01' AS date) {DAILY_GOLD_SELECT}"

EVENT_TOTALS_REPEATED_RUNS = f"""
WITH {EVENT_TOTALS}, days AS (SELECT unnest([DATE '2023-02-01', DATE '2023-02-02', DATE '2023-02-01']) AS date)
{DAILY_GOLD_SELECT}"""

EVENT_TOTALS_BACKFILL = f"WITH {EVENT_TOTALS}, {YEAR_DAYS} {DAILY_GOLD_SELECT}"

TRIGGERED_SENSOR_EVENT_COUNTS = f"""
WITH {EVENT_TOTALS}
SELECT w.id, w.tenant_name AS tenant, count(e.id) AS event_count,
       (sum(count(e.id)) OVER (PARTITION BY w.tenant_name))::BIGINT AS tenant_total
FROM watched w LEFT JOIN watched_events e ON e.id = w.id AND e.date = DATE '2023-02-01'
GROUP BY w.id, w.tenant_name"""

TENANT_MONTHLY_ACTIVITY = f"""
WITH {DAILY_COUNTS}, {EVENT_TOTALS}, {YEAR_DAYS}
SELECT t.name AS tenant, date_trunc('month', days.date)::DATE AS month,
       coalesce(sum(c.total), 0)::BIGINT AS total_measures, coalesce(max(c.total), 0) AS peak_day_measures,
       count(c.total) AS active_days, coalesce(sum(e.events), 0)::BIGINT AS total_events
FROM tenant t JOIN days ON true
LEFT JOIN daily_counts c ON c.tenant_key = t.id AND c.date = days.date
LEFT JOIN event_totals e ON e.tenant_key = t.id AND e.date = days.date
GROUP BY ALL"""
