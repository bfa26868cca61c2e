"""Split documents into token sequences and batch them by length bucket to minimize padding.

All sequences in a bucket are padded to the bucket length. Dynamic programming over the sequence length histogram
finds the bucket lengths that minimize padding. Each bucket is then split into batches that fit a token budget.
"""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.arrays import sizes_to_offsets, expand_segments
from meterlake.llm.batches import iter_document_chunks, to_list_array
from meterlake.llm.frames import select_id_and_text, stored
from meterlake.llm.tokenizer import Tokenizer, read_ranks

# Row and byte limits for one tokenizer batch.
TOKENIZE_BATCH_ROWS = 2**16
TOKENIZE_BATCH_BYTES = 2**22
# Approximate number of tokens per bucket slice, the window partition used for row numbering.
SLICE_TOKENS = 2**24


def pack(
    docs: DataFrame,
    vocabulary: str | None = None,
    max_length: int = 2048,
    buckets: int = 16,
    batch_tokens: int = 65_536,
) -> DataFrame:
    """Tokenize ``docs`` with :func:`tokenize_documents` and batch the result with :func:`assign_bucketed_batches`."""
    if batch_tokens < max_length:
        raise ValueError(
            f"A batch of {batch_tokens} tokens cannot hold a sequence of {max_length}"
        )
    return assign_bucketed_batches(
        stored(tokenize_documents(docs, vocabulary, max_length), "sequences"),
        buckets,
        batch_tokens,
    )


def tokenize_documents(
    docs: DataFrame, vocabulary: str | None = None, max_length: int = 2048
) -> DataFrame:
    """Return rows of ``doc_id``, ``piece``, ``n_tokens`` and ``token_ids``. Only the driver reads ``vocabulary``.

    An end token (the first id after the vocabulary) is appended to each document, which is then split into pieces of
    up to ``max_length`` tokens, numbered from 0. Nothing is truncated. A null or empty text yields only the end token.
    Every row is treated as a document, including duplicates and rows with a null ``doc_id``.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        Tokenizer(read_ranks(vocabulary))
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_document_chunks(
            batches, TOKENIZE_BATCH_ROWS, TOKENIZE_BATCH_BYTES
        ):
            token_ids, doc_lengths = tokenizer.value.encode(texts)
            row_idx, piece_idx = expand_segments(-(-doc_lengths // max_length))
            lengths = np.minimum(
                doc_lengths[row_idx] - piece_idx * max_length, max_length
            )
            sequences = {
                "doc_id": rows["doc_id"].take(row_idx),
                "piece": piece_idx.astype(np.int32),
                "n_tokens": lengths.astype(np.int32),
                "token_ids": to_list_array(sizes_to_offsets(lengths), token_ids),
            }
            yield pa.record_batch(sequences)

    return select_id_and_text(docs).mapInArrow(
        tokenize_partition, "doc_id long, piece int, n_tokens int, token_ids array<int>"
    )


def optimal_bucket_lengths(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` bucket lengths, in ascending order, that minimize total padding."""
    if buckets < 1:
        raise ValueError("There must be at least one bucket")
    lengths = sorted(histogram)
    cumulative_counts = sizes_to_offsets([histogram[length] for length in lengths])
    # cost[b, n] is the minimum padded size of the sequences with the n shortest lengths, using at most b buckets.
    cost = np.zeros((buckets + 1, len(lengths) + 1), np.int64)
    cost[0, 1:] = np.iinfo(np.int64).max // 2
    backpointers = np.zeros_like(cost)
    for n, length in enumerate(lengths, 1):
        split_costs = cost[:-1, :n] + length * (
            cumulative_counts[n] - cumulative_counts[:n]
        )
        cost[1:, n], backpointers[1:, n] = split_costs.min(axis=1), split_costs.argmin(
            axis=1
        )
    bucket_lengths, n = [], len(lengths)
    while n:
        bucket_lengths.append(lengths[n - 1])
        n = backpointers[buckets + 1 - len(bucket_lengths), n]
    return bucket_lengths[::-1]


def assign_bucketed_batches(
    sequences: DataFrame, buckets: int = 16, batch_tokens: int = 65_536
) -> DataFrame:
    """Assign each sequence a ``padded_length`` and a zero-based ``bucket``, ``batch_id`` and ``slot`` in its batch.

    A batch holds as many padded sequences from one bucket as fit in ``batch_tokens``; only a bucket's last batch
    may hold fewer. Sequences are assigned in hash order so that batches mix documents. Rows are numbered per slice
    to handle arbitrarily large buckets. ``sequences`` is scanned three times, but ``token_ids`` is read only once.
    """
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    bucket_lengths = np.array(optimal_bucket_lengths(histogram, buckets) or [1])
    bucket_counts = np.bincount(
        np.searchsorted(bucket_lengths, list(histogram)),
        list(histogram.values()),
        len(bucket_lengths),
    )
    batch_sizes = np.maximum(batch_tokens // bucket_lengths, 1)
    batch_offsets = sizes_to_offsets(np.ceil(bucket_counts / batch_sizes))
    min_slices = 8 * int(
        sequences.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tokens_per_slice = max(
        min(SLICE_TOKENS, bucket_counts @ bucket_lengths / min_slices), 1
    )
    rows_per_slice = max(bucket_counts.sum() / min_slices, 1)
    slices_per_bucket = [
        math.ceil(max(n * length / tokens_per_slice, n / rows_per_slice))
        for n, length in zip(bucket_counts, bucket_lengths)
    ]

    def lookup_by_bucket(values) -> Column:
        return F.lit([int(value) for value in values]).cast("array<long>")[
            F.col("bucket")
        ]

    # Slices are hash ranges, so batch assignment does not depend on the number of slices.
    sort_hash = F.xxhash64("doc_id", "piece")
    bucket = F.array_size(
        F.filter(
            F.lit(bucket_lengths.tolist()), lambda length: length < F.col("n_tokens")
        )
    )
    sliced = sequences.select(
        "doc_id", "piece", "n_tokens", "token_ids", bucket.alias("bucket")
    )
    sliced = sliced.withColumn(
        "slice",
        F.shiftright(
            F.shiftrightunsigned(sort_hash, 32) * lookup_by_bucket(slices_per_bucket),
            32,
        ),
    )
    preceding_rows = F.sum("count").over(
        Window.partitionBy("bucket").orderBy("slice")
    ) - F.col("count")
    slice_offsets = (
        sliced.groupBy("bucket", "slice")
        .count()
        .select("bucket", "slice", preceding_rows.alias("before"))
    )

    slice_window = Window.partitionBy("bucket", "slice").orderBy(
        F.shiftrightunsigned(sort_hash, 1), "token_ids"
    )
    rank = F.col("before") + F.row_number().over(slice_window) - 1
    return sliced.join(slice_offsets, ["bucket", "slice"]).select(
        "doc_id",
        "piece",
        "n_tokens",
        "bucket",
        lookup_by_bucket(bucket_lengths).cast("int").alias("padded_length"),
        (
            lookup_by_bucket(batch_offsets)
            + F.floor(rank / lookup_by_bucket(batch_sizes))
        ).alias("batch_id"),
        (rank % lookup_by_bucket(batch_sizes)).cast("int").alias("slot"),
        "token_ids",
    )
