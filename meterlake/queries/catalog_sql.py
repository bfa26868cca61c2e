"""DuckDB SQL equivalents of the catalog queries."""

from meterlake.queries.common_sql import EVENT_TOTALS

TENANT_LISTING = "SELECT name, count(*) OVER () AS tenant_count FROM tenant"

REPORTING_SENSORS = """
SELECT s.id, lower(t.uuid) AS tenant_uuid, lower(d.uuid) AS device_uuid, lower(s.uuid) AS measurement_uuid
FROM device_measurement s JOIN device d ON d.id = s.device_id JOIN tenant t ON t.id = d.tenant_id
WHERE s.date_last_value_reported IS NOT NULL"""

TRIGGERED_SENSORS = f"WITH {EVENT_TOTALS} SELECT * EXCLUDE (tenant_key) FROM watched"

TENANT_FLEET_COUNTS = """
SELECT t.name AS tenant, count(DISTINCT d.id) AS devices, count(s.id) AS sensors,
       count(s.date_last_value_reported) AS reporting_sensors,
       count(*) FILTER (s.id IN (SELECT device_measurement_id FROM sensor_trigger WHERE last_evaluation IS NOT NULL))
           AS triggered_sensors
FROM tenant t LEFT JOIN device d ON d.tenant_id = t.id LEFT JOIN device_measurement s ON s.device_id = d.id
GROUP BY t.name"""

CATALOG_UUID_VALIDATION = """
WITH stored AS (
    SELECT 'tenant' AS source, id, uuid FROM tenant
    UNION ALL SELECT 'device', id, uuid FROM device
    UNION ALL SELECT 'device_measurement', id, uuid FROM device_measurement
),
stripped AS (
    SELECT *, replace(trim(replace(replace(uuid, 'urn:', ''), 'uuid:', ''), '{}'), '-', '') AS d FROM stored
),
normalised AS (
    SELECT *, CASE WHEN regexp_full_match(d, '[0-9a-fA-F]{32}')
                   THEN lower(concat_ws('-', d[1:8], d[9:12], d[13:16], d[17:20], d[21:32])) END AS canonical
    FROM stripped
)
SELECT source, id, canonical,
       CASE WHEN canonical IS NULL THEN 'invalid' WHEN canonical = uuid THEN 'clean' ELSE 'repaired' END AS status,
       count(canonical) OVER (PARTITION BY source, canonical) > 1 AS shared
FROM normalised"""

CATALOG_BROKEN_LINKS = """
WITH links AS (
    SELECT 'device' AS source, d.id, d.tenant_id AS parent_id, t.id AS parent, t.id AS reached
    FROM device d LEFT JOIN tenant t ON t.id = d.tenant_id
    UNION ALL
    SELECT 'device_measurement', s.id, s.device_id, d.id, t.id
    FROM device_measurement s LEFT JOIN device d ON d.id = s.device_id LEFT JOIN tenant t ON t.id = d.tenant_id
    UNION ALL
    SELECT 'sensor_trigger', g.id, g.device_measurement_id, s.id, t.id
    FROM sensor_trigger g LEFT JOIN device_measurement s ON s.id = g.device_measurement_id
    LEFT JOIN device d ON d.id = s.device_id LEFT JOIN tenant t ON t.id = d.tenant_id
)
SELECT source, id, parent_id,
       CASE WHEN parent_id IS NULL THEN 'null_parent' WHEN parent IS NULL THEN 'missing_parent' ELSE 'broken_above' END
           AS reason
FROM links WHERE reached IS NULL"""

CATALOG_SNAPSHOT_TO_LAKE = """
SELECT s.id, lower(s.uuid) AS measurement_uuid, lower(d.uuid) AS device_uuid, lower(t.uuid) AS tenant_uuid,
       t.name AS tenant_name, s.date_last_value_reported,
       count(g.id) AS triggers, max(g.last_evaluation) AS last_evaluation
FROM device_measurement s LEFT JOIN device d ON d.id = s.device_id LEFT JOIN tenant t ON t.id = d.tenant_id
LEFT JOIN sensor_trigger g ON g.device_measurement_id = s.id
GROUP BY ALL"""

SENSOR_LAST_REPORTED_REFRESH = """
WITH seen AS (
    SELECT s.id, s.date_last_value_reported AS stored, max(m.timestamp) AS newest
    FROM device_measurement s LEFT JOIN measurements m ON m.sensor_id = lower(s.uuid) GROUP BY ALL
)
SELECT id, greatest(stored, newest) AS date_last_value_reported,
       CASE WHEN stored IS NULL AND newest IS NOT NULL THEN 'first_report'
            WHEN newest > stored THEN 'advanced' ELSE 'unchanged' END AS outcome
FROM seen"""
