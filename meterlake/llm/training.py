"""Utilities for bounded training samples, distributed matrix sums and model persistence."""

import io
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.frames import select_id_and_text, stored

MAX_TRAINING_TASKS = 16


def materialize_sample_texts(sampled_rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Materialize a sample with its document texts. ``sampled_rows`` is broadcast, so it must end in a ``limit``."""
    sample = select_id_and_text(docs).join(
        F.broadcast(stored(sampled_rows, "chosen")), "doc_id"
    )
    num_partitions = min(
        docs.sparkSession.sparkContext.defaultParallelism, MAX_TRAINING_TASKS
    )
    return stored(
        sample.repartition(num_partitions, "doc_id").dropDuplicates(["doc_id"]),
        "sample",
    )


def sum_over_batches(
    sample: DataFrame,
    shape: tuple[int, ...],
    map_batches: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
) -> np.ndarray:
    """Sum the arrays that ``map_batches`` yields for the sample, with one partial sum per coalesced partition."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for array in map_batches(batches):
            total += array
        yield pa.record_batch({"total": [total.tobytes()]})

    partial_sums = (
        sample.coalesce(MAX_TRAINING_TASKS)
        .mapInArrow(sum_partition, "total binary")
        .collect()
    )
    return sum(
        (np.frombuffer(row.total).reshape(shape) for row in partial_sums),
        np.zeros(shape),
    )


def save_arrays(spark: SparkSession, location: str, **arrays) -> None:
    """Write a model's arrays to a new Parquet table, one row per array, serialized in ``.npy`` format."""

    def serialize(values) -> bytes:
        np.save(buffer := io.BytesIO(), np.asarray(values), allow_pickle=False)
        return buffer.getvalue()

    table = pa.table(
        {
            "name": list(arrays),
            "content": [serialize(values) for values in arrays.values()],
        }
    )
    spark.createDataFrame(table).write.parquet(location)


def load_arrays(spark: SparkSession, location: str, *names: str) -> list[np.ndarray]:
    """Load the named arrays written by :func:`save_arrays`. Pickle is disabled, so the file cannot execute code."""
    contents = dict(
        spark.read.schema("name string, content binary")
        .parquet(location)
        .dropna()
        .collect()
    )
    if contents.keys() != set(names):
        raise ValueError(f"{location} holds no model of this kind")
    return [np.load(io.BytesIO(contents[name]), allow_pickle=False) for name in names]
