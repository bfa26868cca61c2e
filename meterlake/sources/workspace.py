"""Scratch space in the cluster's shared checkpoint folder, where intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from meterlake.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CODEC_SETTING = "spark.sql.parquet.compression.codec"

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scoped_folders")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterlake-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder, deleted when the enclosing :func:`scratch_scope` (if any) or the application exits."""
    folder = TemporaryFolder(spark, get_shared_folder(spark), f"meterlake-{label}")
    _scoped_folders.get([]).append(folder)
    return folder.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block on exit, so they do not accumulate in streaming jobs."""
    folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def create_compressed_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer using the session's codec or Zstandard. Snappy compresses IDs and timestamps poorly."""
    return rows.write.option(
        "compression", rows.sparkSession.conf.get(CODEC_SETTING, None) or "zstd"
    )


def materialize(
    rows: DataFrame, label: str, folder_per: str | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, to truncate lineage and get accurate size statistics."""
    spark = rows.sparkSession
    location = f"{create_scratch_folder(spark, label)}/rows"
    create_compressed_writer(rows).parquet(location, partitionBy=folder_per)
    return spark.read.schema(rows.schema).parquet(location)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the block for reuse across writes. Partitions on a lost executor are recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
