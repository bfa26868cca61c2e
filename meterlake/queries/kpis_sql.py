"""DuckDB SQL equivalents of the KPI queries."""

from meterlake.queries.common_sql import DAILY_COUNTS, MADRID_MIDNIGHT_MS, YEAR_DAYS

# Each measured tenant's KPI (existing or newly generated ID), with its count for every day of the year.
YEAR_KPI_VALUES = f"""{DAILY_COUNTS}, {YEAR_DAYS},
owner AS (SELECT id, lower(uuid) AS uuid FROM tenant WHERE name = 'PLATFORM_OWNER'),
looked_up AS (
    SELECT *, (SELECT min(uuid) FROM kpi WHERE name = kpi_name) AS found,
           md5(concat_ws('/', kpi_name, (SELECT bit_xor(('0x' || md5(uuid)[:15])::BIGINT) FROM kpi))) AS d
    FROM measured
),
tenant_kpis AS (
    SELECT tenant_key, tenant, kpi_name, found IS NULL AS created,
           coalesce(found, concat_ws('-', d[1:8], d[9:12], '3' || d[14:16], '8' || d[18:20], d[21:32])) AS kpi_id
    FROM looked_up
),
year_values AS (
    SELECT tenant_kpis.*, (SELECT uuid FROM owner) AS tenant_id, date, {MADRID_MIDNIGHT_MS} AS timestamp,
           coalesce(total, 0) AS total, coalesce(total, 0)::VARCHAR AS value
    FROM tenant_kpis JOIN days ON true LEFT JOIN daily_counts USING (tenant_key, date)
)"""

KPI_DAILY_BACKFILL = f"""
WITH {YEAR_KPI_VALUES} SELECT kpi_name, tenant_id, kpi_id, date, timestamp, value FROM year_values"""

KPI_BACKFILL_REGISTRY = f"""
WITH {YEAR_KPI_VALUES},
registry AS (
    SELECT * FROM kpi
    UNION ALL BY NAME
    SELECT kpi_id AS uuid, kpi_name AS name, (SELECT id FROM owner) AS tenant_id,
           'DAILY' AS time_period, 'COUNT' AS operation, 'Europe/Madrid' AS timezone
    FROM tenant_kpis WHERE created
)
SELECT r.uuid, r.name, r.tenant_id, r.time_period, r.operation, r.timezone,
       coalesce(to_timestamp(v.timestamp / 1000), r.date_last_value_reported) AS date_last_value_reported,
       coalesce(v.value, r.last_value_reported) AS last_value_reported
FROM registry r LEFT JOIN year_values v
  ON v.kpi_id = r.uuid AND v.date = DATE '2023-12-31'
 AND coalesce(epoch_us(r.date_last_value_reported) <= v.timestamp * 1000, true)"""

KPI_BACKFILL_REPORT = f"""
WITH {YEAR_KPI_VALUES}
SELECT tenant, kpi_name, kpi_id, created, min(date) AS start_date, max(date) AS end_date, count(*) AS days,
       (SELECT count(s.date_last_value_reported) FROM device d JOIN device_measurement s ON s.device_id = d.id
        WHERE d.tenant_id = tenant_key) AS total_sensors,
       sum(total)::BIGINT AS total_measures
FROM year_values GROUP BY tenant_key, tenant, kpi_name, kpi_id, created"""

KPI_BACKFILL_RESTART = f"""
WITH {YEAR_KPI_VALUES}
SELECT kpi_name, date, value, greatest((SELECT count(*) FROM kpi WHERE name = kpi_name), 1) AS definitions
FROM year_values"""

KPI_VALUES_UPSERT = f"""
WITH {YEAR_KPI_VALUES},
written AS (
    SELECT tenant_id, kpi_id, date, timestamp, value FROM year_values WHERE NOT created AND tenant_id IS NOT NULL
)
SELECT * FROM written
UNION ALL BY NAME
SELECT * FROM kpi_values ANTI JOIN written USING (tenant_id, kpi_id, date, timestamp)"""

KPI_ADVANCE_LAST_VALUES = """
WITH newest AS (
    SELECT * FROM kpi_values
    QUALIFY row_number() OVER (PARTITION BY kpi_id ORDER BY timestamp DESC, date DESC, tenant_id DESC) = 1
)
SELECT k.uuid,
       coalesce(make_timestamptz(v.timestamp * 1000), k.date_last_value_reported) AS date_last_value_reported,
       CASE WHEN v.kpi_id IS NULL THEN k.last_value_reported ELSE v.value END AS last_value_reported,
       v.kpi_id IS NOT NULL AS advanced
FROM kpi k LEFT JOIN newest v
  ON v.kpi_id = k.uuid AND coalesce(epoch_us(k.date_last_value_reported) <= v.timestamp * 1000, true)"""

KPI_LATE_DATA_REFRESH = f"""
WITH {DAILY_COUNTS}
SELECT tenant, date,
       count(*) FILTER ((received_at >= timezone('Europe/Madrid', (date + 1)::TIMESTAMP)) IS NOT TRUE) AS old_count,
       count(*) AS new_count
FROM counted JOIN measured USING (tenant_key) GROUP BY tenant, date HAVING old_count < new_count"""

KPI_DEFINITION_AUDIT = rf"""
WITH {DAILY_COUNTS}
SELECT tenant, kpi_name, count(*) FILTER (k.name = kpi_name) AS definitions,
       count(*) FILTER (k.name = kpi_name AND holder.name IS DISTINCT FROM 'PLATFORM_OWNER') AS other_owner,
       count(*) FILTER (k.name <> kpi_name) AS look_alikes
FROM measured
LEFT JOIN kpi k ON lower(regexp_replace(k.name, '\s', '', 'g')) = lower(regexp_replace(kpi_name, '\s', '', 'g'))
LEFT JOIN tenant holder ON holder.id = k.tenant_id
GROUP BY ALL"""

KPI_STORED_VALUE_AUDIT = f"""
WITH {YEAR_KPI_VALUES}
SELECT y.tenant, y.date, y.total AS expected, count(v.kpi_id) AS stored_rows,
       CASE WHEN y.created THEN 'no_kpi' WHEN count(v.kpi_id) = 0 THEN 'missing'
            WHEN bool_and(v.value IS NOT DISTINCT FROM y.value) THEN 'ok' ELSE 'wrong' END AS status
FROM year_values y LEFT JOIN kpi_values v ON v.kpi_id = y.kpi_id AND v.date = y.date
GROUP BY y.tenant, y.date, y.total, y.created"""

KPI_VOLUME_ANOMALIES = f"""
WITH {DAILY_COUNTS}, {YEAR_DAYS},
grid AS (
    SELECT tenant, date, coalesce(total, 0) AS total
    FROM measured JOIN days ON true LEFT JOIN daily_counts USING (tenant_key, date)
),
deviating AS (
    SELECT a.tenant, a.date, a.total, avg(b.total) AS baseline
    FROM grid a JOIN grid b ON b.tenant = a.tenant AND a.date - b.date IN (7, 14, 21, 28)
    WHERE a.date >= DATE '2023-01-29' GROUP BY ALL HAVING abs(a.total - baseline) > baseline / 2
),
stretches AS (SELECT *, date - (row_number() OVER (PARTITION BY tenant ORDER BY date))::INT AS stretch FROM deviating)
SELECT tenant, min(date) AS start_date, max(date) AS end_date, sum(total)::BIGINT AS actual, sum(baseline) AS expected
FROM stretches GROUP BY tenant, stretch HAVING count(*) >= 2 AND end_date < DATE '2023-12-31'"""
