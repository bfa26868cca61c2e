"""Readers and writers for CSV files of sensor readings in local time.

Platform exports have one file per sensor with exactly the columns ``timestamp,value``, and are parsed strictly, line
by line. For all other CSV files, columns are resolved from the header.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.functions.values import with_pushdown_barrier, finite_or_null
from meterlake.operators.skew import Lookup
from meterlake.schemas import EXPORT_COLUMNS, HOURLY_SERIES
from meterlake.sources.workspace import materialize

HEADER = ",".join(EXPORT_COLUMNS.names)
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_TIME_FIELD_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9],"
)
_ISO_TIME_PATTERN = r"\A *[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}| *\z)"
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_CSV_OPTIONS = {
    "header": True,
    "timestampNTZFormat": TIME_FORMAT,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _add_line_numbers(df: DataFrame, content: Column) -> DataFrame:
    """Return ``file_path``, ``file_name``, a 1-based ``line_no`` and ``content`` for each row of a file scan.

    Large files are read in parallel splits. Rows are numbered within their split, then offset by the number
    of rows in the file's earlier splits.
    """
    split_keys = ["file_path", "file_block_start"]
    metadata_columns = [f"_metadata.{name}" for name in (*split_keys, "file_name")]
    position = F.monotonically_increasing_id().alias("position")
    lines = materialize(
        df.select(*metadata_columns, position, content.alias("content")), "export-lines"
    )
    split_stats = lines.groupBy(split_keys).agg(
        F.max("position").alias("last"), F.count("*").alias("lines")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offsets = split_stats.select(
        *split_keys, (cumulative_lines - F.col("last")).alias("shift")
    )
    line_no = (F.col("position") + F.col("shift")).alias("line_no")
    return lines.join(Lookup.of(offsets).hinted, split_keys).select(
        "file_path", "file_name", line_no, "content"
    )


def _extract_sensor_id() -> Column:
    return F.regexp_replace("file_name", r"\.csv(\.\w+)?\z", "")


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all ``<sensor_id>.csv`` files under ``path`` as ``sensor_id``, a 1-based ``line_no`` and ``line``."""
    lines = _add_line_numbers(spark.read.text(path), F.col("value"))
    return lines.select(
        _extract_sensor_id().alias("sensor_id"),
        "line_no",
        F.col("content").alias("line"),
    )


def read_by_header(
    spark: SparkSession, path: str, multi_line: bool = False, max_columns: int = 32
) -> tuple[DataFrame, DataFrame]:
    """Parse CSV files into readings (``sensor_id``, ``line_no``, ``ds``, ``y``) and records with no valid timestamp.

    Each file's first record is its header, with ``timestamp``, ``value`` and any other columns in any order and case.
    Without a ``sensor_id`` column, the ID comes from the file name. The job fails if a header lacks ``timestamp`` or
    ``value``, or exceeds ``max_columns``. Timestamps are ISO, separated by a space or ``T``; time zones are ignored.
    ``y`` is null unless the value is finite and the record has no more fields than the header. Blank lines are not
    counted.

    With ``multi_line``, quoted fields may contain line breaks, and each file is read by a single task.
    """
    column_names = [f"field_{index}" for index in range(max_columns + 1)]
    reader = spark.read.schema(", ".join(f"{name} STRING" for name in column_names))
    records = _add_line_numbers(
        reader.csv(path, escape='"', multiLine=multi_line), F.array(column_names)
    )
    headers = Lookup.of(
        records.filter("line_no = 1").select(
            "file_path", _places(max_columns).alias("place")
        )
    )

    def get_field(name: str) -> Column:
        return F.get("content", F.col("place")[name] - 1)

    explicit_sensor_id = F.when(
        F.col("place.sensor_id") > 0, F.coalesce(get_field("sensor_id"), F.lit(""))
    )
    parsed_df = headers.join_to(records, ["file_path"]).withColumns(
        {
            "sensor_id": F.coalesce(explicit_sensor_id, _extract_sensor_id()),
            "ds": F.when(
                get_field("timestamp").rlike(_ISO_TIME_PATTERN),
                get_field("timestamp").try_cast("timestamp_ntz"),
            ),
            "y": F.when(
                get_field("surplus").isNull(),
                finite_or_null(get_field("value").try_cast("double")),
            ),
        }
    )
    malformed_df = parsed_df.filter(
        F.isnull("ds")
        & ~_normalize_column_name(get_field("timestamp")).eqNullSafe("timestamp")
    )
    return (
        parsed_df.filter("ds IS NOT NULL").select("sensor_id", "line_no", "ds", "y"),
        malformed_df.select(
            "file_path", "line_no", F.array_compact("content").alias("fields")
        ),
    )


def _normalize_column_name(field: Column) -> Column:
    return F.lower(F.trim(field))


def _places(max_columns: int) -> Column:
    """Return the 1-based positions of the known columns (0 if absent) and of the first extra field (``surplus``)."""
    header = F.transform("content", _normalize_column_name)
    positions = {
        name: F.array_position(header, name).cast("int") for name in HOURLY_SERIES.names
    }
    column_count = F.array_max(
        F.transform("content", lambda name, index: F.when(name.isNotNull(), index + 1))
    )
    positions_struct = F.struct(
        *[pos.alias(name) for name, pos in positions.items()],
        (column_count + 1).alias("surplus"),
    )
    error_message = f" needs a header of at most {max_columns} columns that names timestamp and value"
    is_valid = (
        (positions["timestamp"] > 0)
        & (positions["value"] > 0)
        & (column_count <= max_columns)
    )
    return F.when(is_valid, positions_struct).otherwise(
        F.raise_error(F.concat("file_path", F.lit(error_message)))
    )


def _parse_timestamp() -> Column:
    text = F.substring("line", 1, len(TIME_FORMAT))
    return F.when(
        F.col("line").rlike(_TIME_FIELD_PATTERN),
        text.try_cast(EXPORT_COLUMNS["timestamp"].dataType),
    )


def _parse_value() -> Column:
    text = F.substr("line", F.lit(len(TIME_FORMAT) + 2))
    return F.when(
        text.rlike(_DECIMAL_PATTERN), text.try_cast(EXPORT_COLUMNS["value"].dataType)
    )


def readings(lines: DataFrame) -> DataFrame:
    """Parse lines starting with a valid timestamp ``ds`` and a comma. ``y`` is null unless the rest is a plain decimal.

    Both columns are parsed with regular expressions because Spark's CSV reader would read ``12,5`` as 12.
    """
    valid_df = lines.withColumn("ds", with_pushdown_barrier(_parse_timestamp())).filter(
        "ds IS NOT NULL"
    )
    return valid_df.select("sensor_id", "line_no", "ds", _parse_value().alias("y"))


def get_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that are neither a reading nor a header."""
    return lines.filter(_parse_timestamp().isNull() & (F.col("line") != HEADER)).select(
        "sensor_id", "line_no", "line"
    )


def write_hourly_csv(series: DataFrame, location: str) -> None:
    """Write ``sensor_id,timestamp,value`` files to a folder that must not exist yet."""
    series.select(HOURLY_SERIES.names).write.options(**_CSV_OPTIONS).csv(location)


def read_hourly_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read :func:`write_hourly_csv` output. IDs are never null, so restore the empty IDs that CSV reads as null."""
    series = (
        spark.read.schema(HOURLY_SERIES)
        .options(**_CSV_OPTIONS, multiLine=True)
        .csv(location)
    )
    return series.fillna({"sensor_id": ""})
