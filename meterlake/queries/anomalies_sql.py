"""DuckDB SQL equivalents of the baseline and anomaly detection queries."""

from meterlake.queries.common_sql import ANOMALIES, POINTS, SCORED_POINTS

WEEKLY_BASELINE_PROFILES = f"""
WITH {POINTS}
SELECT sensor_id, weekday, hour, count(*) AS points, avg(y) AS baseline, min(y) AS low, max(y) AS high
FROM points WHERE training AND y IS NOT NULL GROUP BY ALL"""

ROBUST_WEEKLY_BASELINE = f"""
WITH RECURSIVE {POINTS},
levels AS (
    SELECT sensor_id, weekday, hour, list(y) AS ys, avg(y) AS plain_mean, avg(y) AS level, 0 AS step
    FROM points WHERE training AND y IS NOT NULL GROUP BY sensor_id, weekday, hour
    UNION ALL
    SELECT sensor_id, weekday, hour, ys, plain_mean,
           list_avg([least(greatest(y, level - 3), level + 3) FOR y IN ys]), step + 1
    FROM levels WHERE step < 20
)
SELECT sensor_id, weekday, hour, len(ys) AS points, plain_mean, level AS baseline FROM levels WHERE step = 20"""

ANOMALY_INTERVALS = (
    f"WITH {ANOMALIES} SELECT sensor_id, start_ts, end_ts, points, peak FROM anomalies"
)

ANOMALY_INTERVALS_OWN_THRESHOLD = f"""
WITH {SCORED_POINTS},
thresholds AS (
    SELECT sensor_id, 5 * list_sort(list(abs(diff)))[(count(*) + 1) // 2] AS threshold
    FROM scored WHERE NOT training AND diff IS NOT NULL GROUP BY sensor_id
),
numbered AS (
    SELECT *, count(*) FILTER ((abs(diff) > threshold + 0.000001) IS NOT TRUE) OVER in_order AS run,
           lead(ds) OVER in_order IS NOT NULL AS followed
    FROM scored JOIN thresholds USING (sensor_id) WINDOW in_order AS (PARTITION BY sensor_id ORDER BY ds)
)
SELECT sensor_id, min(ds) AS start_ts, max(ds) AS end_ts, count(*) AS points, max(abs(diff)) AS peak, threshold
FROM numbered WHERE abs(diff) > threshold + 0.000001 GROUP BY sensor_id, threshold, run
HAVING bool_and(followed) AND epoch_us(max(ds)) - epoch_us(min(ds)) >= 4 * 3600000000"""

ANOMALY_ONGOING_RUNS = f"""
WITH {ANOMALIES}
SELECT sensor_id, start_ts, end_ts AS last_ts, points, span >= 4 * 3600000000 AS sustained, last_diff
FROM runs WHERE NOT closed"""

ANOMALY_LABELLED_POINTS = f"""
WITH {ANOMALIES}
SELECT p.sensor_id, p.ds, p.y, p.baseline, p.diff, a.start_ts IS NOT NULL AS in_anomaly, a.start_ts
FROM scored p LEFT JOIN anomalies a ON a.sensor_id = p.sensor_id AND p.ds BETWEEN a.start_ts AND a.end_ts"""

ANOMALY_RULE_SWEEP = f"""
WITH {SCORED_POINTS},
thresholds AS (SELECT unnest([3, 5, 10, 20]) AS threshold),
rules AS (SELECT threshold, unnest([4, 24]) AS min_hours FROM thresholds),
numbered AS (
    SELECT *, count(*) FILTER ((abs(diff) > threshold) IS NOT TRUE) OVER in_order AS run,
           lead(ds) OVER in_order IS NOT NULL AS followed
    FROM scored JOIN thresholds ON true WINDOW in_order AS (PARTITION BY threshold, sensor_id ORDER BY ds)
),
runs AS (
    SELECT threshold, sensor_id, epoch_us(max(ds)) - epoch_us(min(ds)) AS span
    FROM numbered WHERE abs(diff) > threshold GROUP BY threshold, sensor_id, run HAVING bool_and(followed)
)
SELECT rules.threshold, min_hours, count(sensor_id) AS anomalies, count(DISTINCT sensor_id) AS sensors,
       coalesce(sum(span), 0) / 3600000000 AS total_hours
FROM rules LEFT JOIN runs ON runs.threshold = rules.threshold AND span >= min_hours * 3600000000 GROUP BY ALL"""

ANOMALY_EVENT_OVERLAP = f"""
WITH {ANOMALIES}
SELECT a.sensor_id, start_ts, end_ts, count(e.timestamp) AS event_count, min(e.timestamp) AS first_event_ts
FROM anomalies a LEFT JOIN sensor_events e ON e.sensor_id = a.sensor_id AND e.timestamp BETWEEN start_ts AND end_ts
GROUP BY ALL"""

ANOMALY_DEVICE_EPISODES = f"""
WITH {ANOMALIES},
placed AS (
    SELECT DISTINCT s.device_id, sensor_id, start_ts, end_ts
    FROM anomalies JOIN device_measurement s ON lower(s.uuid) = sensor_id WHERE s.device_id IS NOT NULL
),
openings AS (
    SELECT DISTINCT device_id, start_ts FROM placed a WHERE NOT EXISTS (
        SELECT 1 FROM placed b WHERE b.device_id = a.device_id AND b.start_ts < a.start_ts AND b.end_ts >= a.start_ts
    )
)
SELECT p.device_id, o.start_ts, max(end_ts) AS end_ts, count(*) AS anomalies, count(DISTINCT sensor_id) AS sensors
FROM placed p ASOF JOIN openings o ON p.device_id = o.device_id AND p.start_ts >= o.start_ts GROUP BY ALL"""

ANOMALY_TOP_SENSORS_PER_TENANT = f"""
WITH {ANOMALIES}
SELECT t.name AS tenant, (row_number() OVER (PARTITION BY t.name ORDER BY sum(span) DESC, s.id))::INT AS place,
       s.id, count(*) AS anomalies, sum(span) / 3600000000 AS total_hours
FROM anomalies a JOIN device_measurement s ON lower(s.uuid) = a.sensor_id
JOIN device d ON d.id = s.device_id JOIN tenant t ON t.id = d.tenant_id
GROUP BY t.name, s.id QUALIFY place <= 10"""
