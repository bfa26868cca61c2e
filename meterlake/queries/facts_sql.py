"""DuckDB SQL equivalents of the fact table queries."""

FACTS_LAKE_LOAD = """
SELECT source, date, count(*) AS row_count, count(DISTINCT sensor_id) AS sensors,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM (SELECT 'measurements' AS source, date, sensor_id, timestamp FROM measurements
      UNION ALL SELECT 'sensor_events', date, sensor_id, timestamp FROM sensor_events)
WHERE year(date) = 2023 GROUP BY ALL"""

SENSOR_DAILY_MEASUREMENT_COUNTS = """
SELECT tenant_id, device_id, sensor_id, date, count(*) AS row_count, count(DISTINCT timestamp) AS distinct_times,
       count(*) FILTER (isfinite(value) IS NOT TRUE) AS unusable
FROM measurements GROUP BY ALL"""

FACT_DATE_AUDIT = """
WITH placed AS (SELECT tenant_id, date, timezone('Europe/Madrid', timestamp)::DATE AS local_day FROM measurements),
filed AS (
    SELECT tenant_id, date, count(*) AS n, count(*) FILTER (local_day <> date) AS misfiled FROM placed GROUP BY ALL
),
taken AS (SELECT tenant_id, local_day AS date, count(*) AS n FROM placed GROUP BY 1, 2)
SELECT tenant_id, date, coalesce(filed.n, 0) AS stored_rows, coalesce(taken.n, 0) AS local_rows,
       coalesce(misfiled, 0) AS misfiled_rows,
       ((epoch(timezone('Europe/Madrid', (date + 1)::TIMESTAMP)) - epoch(timezone('Europe/Madrid', date::TIMESTAMP)))
           / 3600)::INT AS day_hours
FROM filed FULL JOIN taken USING (tenant_id, date)"""

UNCOUNTED_MEASUREMENTS = """
WITH filed AS (
    SELECT tenant_id, device_id, sensor_id, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date
    FROM measurements GROUP BY ALL
)
SELECT f.tenant_id, f.device_id, f.sensor_id,
       CASE WHEN count(s.id) = 0 THEN 'unknown_sensor'
            WHEN count(t.id) = 0 THEN 'wrong_owner'
            WHEN count(t.id) FILTER (s.date_last_value_reported IS NOT NULL) = 0 THEN 'never_reported'
            WHEN count(t.id) FILTER (s.date_last_value_reported IS NOT NULL
                                     AND t.name NOT IN ('DEMO_SANDBOX', 'TRIAL_ACCOUNT')) = 0 THEN 'excluded_tenant'
       END AS reason,
       row_count, first_date, last_date
FROM filed f
LEFT JOIN device_measurement s ON lower(s.uuid) = f.sensor_id
LEFT JOIN device d ON d.id = s.device_id AND lower(d.uuid) = f.device_id
LEFT JOIN tenant t ON t.id = d.tenant_id AND lower(t.uuid) = f.tenant_id
GROUP BY ALL HAVING reason IS NOT NULL"""

SENSOR_SILENCES = """
WITH successors AS (
    SELECT sensor_id, timestamp AS start_ts, lead(timestamp) OVER (PARTITION BY sensor_id ORDER BY timestamp) AS resumed
    FROM (SELECT DISTINCT sensor_id, timestamp FROM measurements)
),
gaps AS (SELECT *, coalesce(resumed, (SELECT max(timestamp) FROM measurements)) AS end_ts FROM successors)
SELECT sensor_id, start_ts, end_ts, (epoch_us(end_ts) - epoch_us(start_ts)) / 3600000000 AS hours,
       resumed IS NULL AS ongoing
FROM gaps WHERE hours >= 24"""

TENANT_OUTAGES = SENSOR_SILENCES.replace("sensor_id", "tenant_id")

APPROX_HEAVY_SENSORS = """
SELECT tenant_id, sensor_id, count(*) AS sensor_rows,
       (sum(count(*)) OVER (PARTITION BY tenant_id))::BIGINT AS tenant_rows
FROM measurements GROUP BY tenant_id, sensor_id QUALIFY sensor_rows * 50 >= tenant_rows"""
