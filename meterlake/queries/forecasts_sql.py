"""DuckDB SQL equivalents of the time series queries that do not require a fitted model."""

from meterlake.queries.common_sql import POINTS

SERIES_CSV_LOAD = r"""
SELECT sensor_id, line_no, try_strptime(line[:19], '%Y-%m-%d %H:%M:%S') AS ds,
       CASE WHEN regexp_full_match(line[21:], '-?[0-9]+(\.[0-9]+)?') THEN line[21:]::DOUBLE END AS y
FROM series_export
WHERE strftime(ds, '%Y-%m-%d %H:%M:%S,') = line[:20] AND year(ds) > 0"""

SERIES_CSV_QUARANTINE = f"""
SELECT * FROM series_export ANTI JOIN ({SERIES_CSV_LOAD}) USING (sensor_id, line_no) WHERE line <> 'timestamp,value'"""

SERIES_CSV_EXPORT = f"""
WITH {POINTS}
SELECT sensor_id, date_trunc('hour', make_timestamp(epoch_us(ds))) AS timestamp, avg(y) AS value
FROM merged WHERE y IS NOT NULL GROUP BY ALL"""

FORECAST_TRAINING_SET = (
    f"WITH {POINTS} SELECT sensor_id, ds, y, first_ds FROM points WHERE training"
)

FORECAST_COVERAGE_AUDIT = f"""
WITH {POINTS},
placed AS (
    SELECT *, epoch_us(ds) - epoch_us(max(ds) FILTER (training) OVER (PARTITION BY sensor_id)) AS ahead FROM points
)
SELECT sensor_id, min(ds) AS train_start, max(ds) FILTER (ahead <= 0) AS train_end,
       count(*) FILTER (ahead <= 0) AS training, count(y) FILTER (ahead <= 0) >= 2 AS trainable,
       count(*) FILTER (ahead BETWEEN 1 AND 336 * 3600000000 AND ahead % 3600000000 = 0) AS on_grid,
       count(*) FILTER (ahead BETWEEN 1 AND 336 * 3600000000 AND ahead % 3600000000 > 0) AS off_grid,
       count(*) FILTER (ahead > 336 * 3600000000) AS beyond
FROM placed GROUP BY sensor_id"""
