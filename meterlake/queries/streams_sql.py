"""DuckDB SQL for the expected output of each streaming job once all input has been processed."""

from meterlake.queries.changes_sql import CDC_BATCH_MERGE, MIRROR_COLUMNS
from meterlake.queries.common_sql import (
    ANOMALIES,
    CHANGES,
    DAILY_COUNTS,
    EVENT_TOTALS,
    MADRID_MIDNIGHT_MS,
)

CDC_MIRROR_STREAM = (
    f"WITH {CHANGES} SELECT {MIRROR_COLUMNS} FROM last_changes WHERE op <> 'd'"
)

CDC_MIRROR_RESTART = CDC_BATCH_MERGE

CDC_MIRROR_ADOPT_TABLE = f"""
WITH merged AS ({CDC_BATCH_MERGE})
SELECT id, if(id IN (SELECT id FROM task_mirror), 'changed', 'added') AS outcome, * EXCLUDE (id)
FROM (FROM merged EXCEPT SELECT {MIRROR_COLUMNS} FROM task_mirror)
UNION ALL SELECT id, 'removed', "at", op, uuid, task_name, timestamp FROM task_mirror ANTI JOIN merged USING (id)"""

TOPIC_PUBLISH_AND_CONSUME = """
SELECT sensor_id AS message_key, tenant_id, device_id, sensor_id, date, timestamp,
       CASE WHEN isfinite(value) THEN value END AS value, received_at
FROM measurements"""

STREAM_MEASUREMENT_INGEST = """
SELECT * FROM measurements
QUALIFY row_number() OVER (PARTITION BY tenant_id, device_id, sensor_id, date, timestamp
                           ORDER BY received_at DESC NULLS LAST, value DESC NULLS LAST) = 1"""

STREAM_KPI_DAILY_COUNTS = f"""
WITH {DAILY_COUNTS}
SELECT kpi_name, date, {MADRID_MIDNIGHT_MS} AS timestamp, total AS value
FROM daily_counts JOIN measured USING (tenant_key)"""

STREAM_EVENT_TOTALS = f"""
WITH {EVENT_TOTALS}
SELECT tenant_name AS tenant, strftime(date, '%Y-%m-%d') AS date, events AS total_events FROM event_totals"""

STREAM_SENSOR_LAST_VALUE = """
SELECT sensor_id, max(timestamp) AS last_reported, max(timestamp) FILTER (isfinite(value)) AS last_value_ts,
       first(value ORDER BY timestamp DESC, value DESC) FILTER (isfinite(value)) AS last_value
FROM measurements GROUP BY sensor_id"""

STREAM_CHANGE_RATES = f"""
WITH {CHANGES}
SELECT epoch_ms("at")::DATE AS day, op, count(*) AS changes, count(DISTINCT id) AS ids,
       max(floor(epoch_us(published_at) / 1000)::BIGINT - "at") AS max_lag_ms
FROM changes GROUP BY ALL"""

STREAM_ANOMALY_ALERTS = f"""
WITH {ANOMALIES}
SELECT sensor_id, start_ts, min(ds) AS alert_ts, end_ts, closed
FROM runs JOIN numbered USING (sensor_id, run)
WHERE epoch_us(ds) - epoch_us(start_ts) >= 4 * 3600000000 GROUP BY ALL"""

STREAM_SILENCE_ALERTS = """
SELECT tenant_id, sensor_id, max(timestamp) AS silent_since
FROM measurements GROUP BY tenant_id, sensor_id
QUALIFY count(*) >= 24 AND epoch_us(silent_since) - epoch_us(min(timestamp)) <= (count(*) - 1) * 6 * 3600000000
    AND epoch_us(max(max(timestamp)) OVER (PARTITION BY tenant_id)) - epoch_us(silent_since) >= 24 * 3600000000"""
