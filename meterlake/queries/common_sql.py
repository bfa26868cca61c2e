"""Common table expressions (CTEs) shared by the DuckDB query modules."""

# KPI-eligible tenants and daily measurement counts. Days without measurements are omitted.
DAILY_COUNTS = """
measured AS (
    SELECT id AS tenant_key, name AS tenant, 'TM_' || name AS kpi_name
    FROM tenant WHERE name NOT IN ('DEMO_SANDBOX', 'TRIAL_ACCOUNT')
),
counted AS (
    SELECT t.id AS tenant_key, m.date, m.received_at
    FROM tenant t
    JOIN device d ON d.tenant_id = t.id
    JOIN device_measurement s ON s.device_id = d.id AND s.date_last_value_reported IS NOT NULL
    JOIN measurements m ON m.tenant_id = lower(t.uuid) AND m.device_id = lower(d.uuid) AND m.sensor_id = lower(s.uuid)
),
daily_counts AS (SELECT tenant_key, date, count(*) AS total FROM counted GROUP BY ALL)"""

YEAR_DAYS = (
    "days AS (SELECT DATE '2023-01-01' + n::INT AS date FROM range(365) numbers(n))"
)

# Sensors with an evaluated trigger, and their event counts per tenant and day.
EVENT_TOTALS = """
watched AS (
    SELECT s.id, t.id AS tenant_key, t.name AS tenant_name,
           lower(t.uuid) AS tenant_uuid, lower(d.uuid) AS device_uuid, lower(s.uuid) AS measurement_uuid
    FROM device_measurement s JOIN device d ON d.id = s.device_id JOIN tenant t ON t.id = d.tenant_id
    WHERE EXISTS (SELECT 1 FROM sensor_trigger g WHERE g.device_measurement_id = s.id AND g.last_evaluation IS NOT NULL)
),
watched_events AS (
    SELECT w.id, w.tenant_key, w.tenant_name, e.date
    FROM watched w JOIN sensor_events e
      ON e.tenant_id = w.tenant_uuid AND e.entity_id = w.device_uuid AND e.sensor_id = w.measurement_uuid
),
event_totals AS (SELECT tenant_key, tenant_name, date, count(*) AS events FROM watched_events GROUP BY ALL)"""

# Deduplicated messages with their first validation failure, if any, and the valid changes decoded from them.
CHANGES = """
texts AS (
    SELECT DISTINCT "partition", "offset", timestamp AS published_at, value, try(decode(value)) AS text
    FROM change_messages WHERE value IS NOT NULL
),
objects AS MATERIALIZED (
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS doc FROM texts
),
envelopes AS (
    SELECT *, doc ->> '$.payload.op' AS op,
           CASE WHEN (doc ->> '$.payload.op') = 'd' THEN doc -> '$.payload.before' ELSE doc -> '$.payload.after' END
               AS image
    FROM objects
),
checked AS MATERIALIZED (
    SELECT *, CASE
        WHEN text IS NULL THEN 'bad_encoding'
        WHEN doc IS NULL THEN 'bad_json'
        WHEN (json_type(doc, '$.payload.op') = 'VARCHAR'
              AND json_type(doc, '$.payload.ts_ms') IN ('BIGINT', 'UBIGINT')) IS NOT TRUE THEN 'bad_envelope'
        WHEN (json_type(image, '$.id') IN ('BIGINT', 'UBIGINT')) IS NOT TRUE THEN 'bad_key'
        WHEN op <> 'd' AND (json_type(image, '$.uuid') = 'VARCHAR' AND json_type(image, '$.task_name') = 'VARCHAR'
                            AND json_type(image, '$.timestamp') = 'VARCHAR') IS NOT TRUE THEN 'missing_field'
    END AS reason
    FROM envelopes
),
changes AS (
    SELECT "partition", "offset", published_at, (doc ->> '$.payload.ts_ms')::BIGINT AS "at", op,
           (image ->> '$.id')::BIGINT AS id,
           CASE WHEN json_type(image, '$.uuid') = 'VARCHAR' THEN image ->> '$.uuid' END AS uuid,
           CASE WHEN json_type(image, '$.task_name') = 'VARCHAR' THEN image ->> '$.task_name' END AS task_name,
           CASE WHEN json_type(image, '$.timestamp') = 'VARCHAR' THEN image ->> '$.timestamp' END AS timestamp
    FROM checked WHERE reason IS NULL
),
last_changes AS (
    SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY id ORDER BY "offset" DESC, "partition" DESC) = 1
)"""

# Maximum finite value per sensor and timestamp. Each sensor's first 672 hours are flagged as training data.
POINTS = """
merged AS (
    SELECT sensor_id, timestamp AS ds, max(value) FILTER (isfinite(value)) AS y FROM measurements GROUP BY ALL
),
points AS (
    SELECT *, min(ds) OVER (PARTITION BY sensor_id) AS first_ds,
           epoch_us(ds) - epoch_us(min(ds) OVER (PARTITION BY sensor_id)) <= 672 * 3600000000 AS training,
           isodow(make_timestamp(epoch_us(ds)))::INT AS weekday, hour(make_timestamp(epoch_us(ds)))::INT AS hour
    FROM merged
)"""

SCORED_POINTS = f"""{POINTS},
scored AS (
    SELECT *, y - baseline AS diff
    FROM (SELECT *, avg(y) FILTER (training) OVER (PARTITION BY sensor_id, weekday, hour) AS baseline FROM points)
)"""

# Runs of consecutive points deviating from the baseline by more than 3, and the runs that qualify as anomalies.
ANOMALIES = f"""{SCORED_POINTS},
numbered AS (
    SELECT *, count(*) FILTER ((abs(diff) > 3) IS NOT TRUE) OVER in_order AS run,
           lead(ds) OVER in_order IS NOT NULL AS followed
    FROM scored WINDOW in_order AS (PARTITION BY sensor_id ORDER BY ds)
),
runs AS (
    SELECT sensor_id, run, min(ds) AS start_ts, max(ds) AS end_ts, count(*) AS points, max(abs(diff)) AS peak,
           arg_max(diff, ds) AS last_diff, bool_and(followed) AS closed, epoch_us(max(ds)) - epoch_us(min(ds)) AS span
    FROM numbered WHERE abs(diff) > 3 GROUP BY sensor_id, run
),
anomalies AS (SELECT * FROM runs WHERE closed AND span >= 4 * 3600000000)"""

MADRID_MIDNIGHT_MS = "epoch_ms(timezone('Europe/Madrid', date::TIMESTAMP))"
