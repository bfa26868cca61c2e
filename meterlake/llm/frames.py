"""DataFrame helpers shared by the operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.sources.workspace import create_scratch_folder, scratch_scope

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row. Spark would otherwise recompute it per lambda call."""
    return F.transform(F.array(value), func)[0]


def ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as compressed Parquet in the shared checkpoint directory and clean up its shuffle files."""
    return _write_and_reload(df, create_scratch_folder(df.sparkSession, label))


def materialize_with_cleanup(
    spark: SparkSession, label: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it created."""
    folder = create_scratch_folder(spark, label)
    with scratch_scope():
        return _write_and_reload(build_df(), folder)


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    with _shuffle_cleanup(df.sparkSession):
        df.write.parquet(f"{folder}/rows", compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
