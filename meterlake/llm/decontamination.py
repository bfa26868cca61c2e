"""Find the passages that documents share with benchmark items, by winnowing (Schleimer et al., SIGMOD 2003).

In each window of words, only the k-gram with the minimum hash is kept as a fingerprint. Identical windows select
the same k-gram at the same offset, so joining the fingerprints of both sides finds every shared window while
looking up only a fraction of the k-grams. Each hit is then extended word by word.

The strategy depends on the benchmark's size. A small one is broadcast, so documents are read once and never shuffled.
A larger one stays distributed and is joined to the documents on fingerprints. Both give the same results.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.arrays import (
    GOLDEN_GAMMA,
    SortedHashIndex,
    bounded_slices,
    distinct,
    expand_segments,
    run_start_mask,
)
from meterlake.llm.batches import (
    iter_document_chunks,
    to_list_array,
    make_text_udf,
    to_utf8_bytes,
)
from meterlake.llm.frames import select_id_and_text, stored
from meterlake.llm.words import WORD_PATTERN, Tokens, hash_words
from meterlake.operators.skew import Lookup

HIT_BATCH_SIZE = 2**18


def winnow(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the positions of the minimum hash in each sliding window of ``width``, taking the rightmost on ties."""
    n_windows = max(len(hashes) - width + 1, 0)
    min_hashes = hashes[:n_windows].copy()
    offset = np.zeros(n_windows, np.min_scalar_type(width))
    for step in range(1, width):
        candidates = hashes[step : step + n_windows]
        np.maximum(
            offset, (candidates <= min_hashes) * offset.dtype.type(step), out=offset
        )
        np.minimum(min_hashes, candidates, out=min_hashes)
    positions = np.arange(n_windows) + offset
    return positions[run_start_mask(positions)]


def ngram_size_for_window(window: int) -> int:
    return (window + 1) // 2


def fingerprints(texts: Tokens, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the k-grams that winnowing selects for windows of ``window`` words."""
    ngram_hashes = texts.grams(ngram_size_for_window(window))
    positions = winnow(ngram_hashes, window - ngram_size_for_window(window) + 1)
    return positions, ngram_hashes[positions]


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge the overlapping spans of each item. The three rows of ``spans`` are item, start and end."""
    item, start, end = spans[:, np.lexsort(spans[1::-1])]
    running_end = np.maximum.accumulate((item << 32) + end)
    group_starts = np.flatnonzero(
        (item << 32) + start >= np.concatenate([[0], running_end])[:-1]
    )
    return np.stack(
        [
            item[group_starts],
            start[group_starts],
            np.maximum.reduceat(end, group_starts),
        ]
    )


class WindowIndex:
    """Inverted index of fingerprints for the items selected by ``item_mask``, using windows of ``window`` words."""

    def __init__(self, items: Tokens, item_mask: np.ndarray, window: int):
        self._items = items
        self._window = window
        self._gram = ngram_size_for_window(window)
        positions, hashes = fingerprints(items, window)
        item_idx = items.owners_of(positions)
        selected = np.flatnonzero(
            item_mask[item_idx] & (positions + self._gram <= items.bounds[item_idx + 1])
        )
        # Deduplicate by context: a repetitive item has many fingerprints with the same surrounding words.
        selected = selected[
            np.unique(
                self._surroundings(positions[selected], item_idx[selected]),
                return_index=True,
            )[1]
        ]
        selected = selected[np.argsort(hashes[selected])]
        self._keys = SortedHashIndex(hashes[selected])
        self._places = positions[selected]
        self._owners = item_idx[selected]

    def _surroundings(self, positions: np.ndarray, item_idx: np.ndarray) -> np.ndarray:
        digest = item_idx.astype(np.uint64)
        for offset in range(self._gram - self._window, self._window):
            word, in_bounds = _get_word_hashes_at(
                self._items, positions + offset, item_idx
            )
            digest = digest * GOLDEN_GAMMA + word * in_bounds
        return digest

    def shared_spans(self, docs: Tokens) -> Iterator[np.ndarray]:
        """Yield spans that exactly cover the occurrences of the items' windows, as positions in ``docs.hashes``."""
        positions, hashes = fingerprints(docs, self._window)
        matched, first_posting, counts = self._keys.find(hashes)
        for batch in bounded_slices(counts, HIT_BATCH_SIZE):
            hit, offset = expand_segments(counts[batch])
            doc_pos = positions[matched[batch]][hit]
            posting = first_posting[batch][hit] + offset
            start = doc_pos - self._agreeing(
                docs, doc_pos, posting, range(-1, self._gram - self._window - 1, -1)
            )
            end = doc_pos + self._agreeing(docs, doc_pos, posting, range(self._window))
            yield merge_spans(
                np.stack([self._owners[posting], start, end])[
                    :, end - start >= self._window
                ]
            )

    def _agreeing(
        self, docs: Tokens, doc_pos: np.ndarray, posting: np.ndarray, offsets: range
    ) -> np.ndarray:
        """Count matching document and item words at ``offsets`` from each hit, stopping at the first mismatch."""
        doc_idx = docs.owners_of(doc_pos)
        item_idx = self._owners[posting]
        item_pos = self._places[posting]
        match_lengths = np.zeros(len(doc_pos), np.int64)
        still_matching = np.ones(len(doc_pos), bool)
        for offset in offsets:
            doc_word, in_doc = _get_word_hashes_at(docs, doc_pos + offset, doc_idx)
            item_word, in_item = _get_word_hashes_at(
                self._items, item_pos + offset, item_idx
            )
            still_matching &= in_doc & in_item & (doc_word == item_word)
            match_lengths += still_matching
        return match_lengths


def _get_word_hashes_at(
    texts: Tokens, positions: np.ndarray, text_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    in_bounds = (positions >= texts.bounds[text_idx]) & (
        positions < texts.bounds[text_idx + 1]
    )
    return texts.hashes.take(positions, mode="clip"), in_bounds


def _search_by_broadcast(
    texts: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    """Return each row's ``n_words`` and ``spans``, using a benchmark index sent to every task."""
    table = benchmark.toArrow()
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    items = hash_words(to_utf8_bytes(table["text"]))
    item_ids = table["item_id"].combine_chunks()
    window_sizes = np.minimum(items.sizes, window)
    indexes = [
        WindowIndex(items, window_sizes == size, int(size))
        for size in np.unique(window_sizes[window_sizes > 0])
    ]

    def search(chunk: list[bytes]) -> dict:
        docs = hash_words(chunk)
        matches = [spans for index in indexes for spans in index.shared_spans(docs)]
        spans = merge_spans(
            np.concatenate([np.zeros((3, 0), np.int64), *matches], axis=1)
        )
        item, start, end = spans[:, np.argsort(spans[1])]
        doc_start = docs.bounds[docs.owners_of(start)]
        fields = pa.record_batch(
            {
                "start": start - doc_start,
                "end": end - doc_start,
                "item_id": item_ids.take(item),
            }
        )
        return {
            "n_words": docs.sizes,
            "spans": to_list_array(
                np.searchsorted(start, docs.bounds), fields.to_struct_array()
            ),
        }

    schema = (
        f"n_words long, spans array<struct<start: long, end: long, item_id: {id_type}>>"
    )
    return texts.select(
        "doc_id", make_text_udf(search, schema)("text").alias("found")
    ).select("doc_id", "found.*")


def _search_by_join(texts: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """Return rows with either a document's ``n_words`` or one of its ``spans``. Both joins salt frequent passages."""
    items = stored(_fingerprint_benchmark(benchmark, window), "items")
    window_sizes = [size for (size,) in items.select("size").distinct().collect()]
    fingerprint_lookup = Lookup.of(
        items.select("size", F.explode("fingerprints").alias("fingerprint")).distinct()
    )
    hits = fingerprint_lookup.join_to(
        _fingerprint_documents(texts, window_sizes), ["size", "fingerprint"]
    )
    window_lookup = Lookup.of(
        items.select("item", "item_id", "size", F.explode("windows").alias("window"))
    )
    matches = window_lookup.join_to(
        stored(_expand_hits_to_windows(hits, texts), "windows"), ["size", "window"]
    )

    window_spec = Window.partitionBy("doc_id", "item").orderBy("start")
    matches = matches.withColumn("end", F.col("start") + F.col("size"))
    matches = matches.withColumn(
        "opens", F.col("start") >= F.lag("end").over(window_spec)
    )
    spans = matches.withColumn("span", F.count_if("opens").over(window_spec)).groupBy(
        "doc_id", "item", "item_id", "span"
    )
    spans = spans.agg(F.min("start").alias("start"), F.max("end").alias("end"))
    spans = spans.select(
        "doc_id", F.array(F.struct("start", "end", "item_id")).alias("spans")
    )
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    return texts.select("doc_id", n_words.alias("n_words")).unionByName(
        spans, allowMissingColumns=True
    )


def _fingerprint_benchmark(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each ``item`` with its window ``size``, window hashes and fingerprints."""

    def fingerprint_items(chunk: list[bytes]) -> dict:
        items_with_size = [
            (item, min(len(item.hashes), window))
            for item in hash_words(chunk).each_text()
        ]
        return {
            "size": [size for _, size in items_with_size],
            "fingerprints": [
                distinct(fingerprints(item, size)[1]).view(np.int64)
                for item, size in items_with_size
            ],
            "windows": [
                distinct(item.grams(size)).view(np.int64)
                for item, size in items_with_size
            ],
        }

    hashes = make_text_udf(
        fingerprint_items, "size long, fingerprints array<long>, windows array<long>"
    )("text")
    hashed_items = benchmark.select(
        F.xxhash64("item_id", "text").alias("item"), "item_id", hashes.alias("hashes")
    )
    return hashed_items.select("item", "item_id", "hashes.*")


def _fingerprint_documents(texts: DataFrame, window_sizes: list[int]) -> DataFrame:
    """Return each document's fingerprints per window ``size``, with their zero-based word offset as ``place``."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, chunk in iter_document_chunks(batches):
            docs = hash_words(chunk)
            for size in window_sizes:
                positions, hashes = fingerprints(docs, size)
                doc_idx = docs.owners_of(positions)
                join_keys = {
                    "size": np.full(len(positions), size),
                    "fingerprint": hashes.view(np.int64),
                }
                locations = {
                    "doc_id": rows["doc_id"].take(doc_idx),
                    "place": positions - docs.bounds[doc_idx],
                }
                yield pa.record_batch(join_keys | locations)

    return texts.mapInArrow(
        fingerprint_batches, "size long, fingerprint long, doc_id long, place long"
    )


def _expand_hits_to_windows(hits: DataFrame, texts: DataFrame) -> DataFrame:
    """Expand each hit to the document windows that contain it, with their ``start`` and their hash as ``window``."""

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunk in iter_document_chunks(batches):
            columns = {"start": [], "window": []}
            for doc, size, positions in zip(
                hash_words(chunk).each_text(), rows["size"].to_pylist(), rows["places"]
            ):
                window_hashes = doc.grams(size).view(np.int64)
                starts = np.subtract.outer(
                    positions.values.to_numpy(),
                    np.arange(size - ngram_size_for_window(size) + 1),
                )
                starts = distinct(starts[(starts >= 0) & (starts < len(window_hashes))])
                columns["start"].append(starts)
                columns["window"].append(window_hashes[starts])
            list_arrays = {
                name: pa.array(values, pa.list_(pa.int64()))
                for name, values in columns.items()
            }
            yield pa.record_batch(
                {"doc_id": rows["doc_id"], "size": rows["size"]} | list_arrays
            )

    hit_positions = hits.groupBy(F.col("doc_id").alias("hit_id"), "size").agg(
        F.collect_set("place").alias("places")
    )
    hit_texts = texts.join(hit_positions, F.col("doc_id").eqNullSafe(F.col("hit_id")))
    expanded = hit_texts.mapInArrow(
        expand_batches, "doc_id long, size long, start array<long>, window array<long>"
    )
    return expanded.select("doc_id", "size", F.inline(F.arrays_zip("start", "window")))


def find_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = 2**23,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_words``, ``spans`` and ``n_hit``, the number of words in any span.

    A window is ``window`` consecutive words of an item (``item_id``, ``text``), or all words of a shorter item.
    A span (``start``, ``end``, ``item_id``) merges overlapping occurrences of one item's windows, in zero-based word
    offsets with an exclusive end. The benchmark is broadcast only if its size is at most ``broadcast_bytes``.

    Null texts have no words, and items without words match nothing. An item with a null id can still match. Rows with
    the same ``doc_id``, including null, count as one document, and duplicate items count as one item.
    """
    if window < 1:
        raise ValueError("A window must have at least one word")
    items = benchmark.select("item_id", F.col("text").cast("string"))
    items = items.filter(F.col("text").rlike(WORD_PATTERN)).distinct()
    benchmark_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    search = (
        _search_by_broadcast if benchmark_bytes <= broadcast_bytes else _search_by_join
    )
    spans = F.array_sort(F.array_distinct(F.flatten(F.collect_set("spans"))))
    results = search(select_id_and_text(docs), items, window)
    doc_spans = results.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), spans.alias("spans")
    )
    return doc_spans.withColumn("n_hit", _count_covered_words(F.col("spans")))


def _count_covered_words(sorted_spans: Column) -> Column:
    def add_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        n_words = acc["words"] + end - F.greatest(acc["end"], span["start"])
        return F.struct(n_words.alias("words"), end.alias("end"))

    return F.aggregate(
        sorted_spans, F.expr("named_struct('words', 0L, 'end', 0L)"), add_span
    )["words"]


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the documents that share a window with the benchmark."""
    hit_ids = (
        find_contaminated_spans(docs, benchmark, window)
        .filter("n_hit > 0")
        .select(F.col("doc_id").alias("hit_id"))
    )
    return docs.join(hit_ids, docs["doc_id"].eqNullSafe(hit_ids["hit_id"]), "left_anti")
