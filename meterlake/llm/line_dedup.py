"""Remove lines that are near-duplicates of an earlier line, using an exact set-similarity join on their words.

1. Count word frequencies to order tokens rarest first.
2. Deduplicate exact copies of a line before any join, keeping the first occurrence.
3. Probe each prefix token's postings with the :mod:`line_prefixes` filters to get one candidate per posting. A single
   verified match removes a line, so this first pass resolves a large cluster of similar lines in linear time.
4. In a second pass, compare the remaining lines with all unresolved postings. These are grouped into blocks of similar
   lines and verified a block at a time, so a cluster just below the threshold does not explode into pairs either.

Candidate generation shuffles only hashes, packed into one payload per destination. Text is fetched only for lines
that have candidates.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm import line_prefixes
from meterlake.llm.arrays import (
    GOLDEN_GAMMA,
    bounded_slices,
    sizes_to_offsets,
    expand_segments,
    mix64,
    run_start_mask,
)
from meterlake.llm.batches import (
    MAX_CHUNK_BYTES,
    iter_document_chunks,
    pack_binary_array,
    unpack_binary_array,
    to_utf8_bytes,
)
from meterlake.llm.blocks import (
    assign_blocks,
    collect_block_members,
    find_bucket_collisions,
    jaccard_matrix,
    join_block_members,
)
from meterlake.llm.frames import (
    select_id_and_text,
    bind_once,
    stored,
    materialize_with_cleanup,
)
from meterlake.llm.line_prefixes import (
    COUNTER_BITS,
    HASH_BITS,
    LEVEL_BITS,
    MAX_LINES,
    POSTING_RECORD,
    JaccardThreshold,
)
from meterlake.llm.words import WORD_PATTERN, Tokens, hash_words, split_words

LEVELS_PER_DOUBLING = 1.5
# Number of word counters per stripe. Each stripe is aggregated by a single task.
STRIPE = 512
# Approximate number of postings a task holds at once, and the word frequency above which postings are salted.
GROUP_POSTINGS = 100_000
LIST_POSTINGS = 50_000

LINE = ["doc_id", "line_no"]
EARLIER_LINE = ["earlier_doc_id", "earlier_line_no"]
POSTING = list(POSTING_RECORD.names)


def dedup_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove lines whose word set has a Jaccard similarity of at least ``threshold`` with an earlier line.

    Lines are split on line feeds and ordered by ``doc_id``, then by zero-based line number. A removed line still
    counts as an earlier line. ``text`` is rewritten; ``n_lines`` (before removal) and ``removed_lines`` (line
    numbers) are added, replacing any existing columns with those names. All rows and other columns are preserved.

    Lines without words are kept. A null text stays null and has no lines. Rows with a null ``doc_id`` keep their text
    and are excluded from matching. Duplicate rows count as one document and each receives the same result.
    """
    similarity = JaccardThreshold.at_least(threshold)
    texts = select_id_and_text(docs).dropna()
    lines_to_keep = materialize_with_cleanup(
        docs.sparkSession, "kept-lines", lambda: _find_lines_to_keep(texts, similarity)
    )
    joined = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row")).join(
        lines_to_keep, "doc_id", "left"
    )
    result = joined.select(
        "row",
        bind_once(F.split("row.text", "\n"), _remove_duplicate_lines).alias("new"),
    )
    row = F.col("row")
    for name in ("text", "n_lines", "removed_lines"):
        row = row.withField(name, F.col("new")[name])
    return result.select(row.alias("row")).select("row.*")


def _remove_duplicate_lines(lines: Column) -> Column:
    line_numbers = F.sequence(F.lit(0), F.array_size(lines) - 1)
    removal_candidates = F.array_except(line_numbers, F.coalesce("kept", F.array()))
    duplicates = F.filter(
        removal_candidates,
        lambda line_no: F.col("doc_id").isNotNull()
        & lines[line_no].rlike(WORD_PATTERN),
    )
    return bind_once(
        duplicates,
        lambda removed: F.struct(
            F.array_join(
                F.transform(
                    F.array_except(line_numbers, removed),
                    lambda line_no: lines[line_no],
                ),
                "\n",
            ).alias("text"),
            F.coalesce(F.array_size(lines), F.lit(0)).alias("n_lines"),
            F.coalesce(removed, F.array()).alias("removed_lines"),
        ),
    )


def _find_lines_to_keep(texts: DataFrame, similarity: JaccardThreshold) -> DataFrame:
    """Return ``kept`` per document: the numbers of the lines that contain words and match no earlier line."""
    lines = stored(
        _summarize_distinct_lines(texts, _compute_log_frequencies(texts), similarity),
        "lines",
    )
    probe_results = stored(_probe_prefix_index(lines, similarity), "probed")
    prefix_hits = probe_results.filter(F.col("earlier_doc_id").isNotNull()).select(
        *LINE, *EARLIER_LINE, "size"
    )
    unresolved = probe_results.filter(F.col("earlier_doc_id").isNull()).select(POSTING)
    unresolved = find_bucket_collisions(unresolved.withColumnRenamed("token", "bucket"))
    blocks = assign_blocks(unresolved, LINE)

    candidate_pairs = stored(
        _filter_by_prefix_overlap(prefix_hits, similarity), "candidates"
    )
    line_keys = (
        candidate_pairs.select(LINE)
        .union(candidate_pairs.select(EARLIER_LINE))
        .union(blocks.select(LINE))
    )
    line_texts = stored(_fetch_line_text(line_keys, texts), "wording")
    duplicates = stored(
        _verify_pairs(candidate_pairs, line_texts, similarity), "matched"
    )

    # A pair that needs several prefix hits may already have some from the first pass.
    earlier_blocks = blocks.toDF(*EARLIER_LINE, "block")
    first_pass_hits = (
        prefix_hits.join(duplicates, LINE, "left_anti")
        .join(earlier_blocks, EARLIER_LINE)
        .drop(*EARLIER_LINE)
    )
    unmatched = unresolved.join(duplicates, LINE, "left_anti")
    second_pass_hits = _find_candidate_blocks(
        unmatched, unresolved.join(blocks, LINE), similarity
    )
    candidate_blocks = stored(
        _filter_by_prefix_overlap(
            first_pass_hits.unionByName(second_pass_hits), similarity
        ),
        "suspects",
    )
    duplicates = duplicates.union(
        _verify_in_blocks(candidate_blocks, blocks, line_texts, similarity)
    )
    return (
        lines.join(duplicates, LINE, "left_anti")
        .groupBy("doc_id")
        .agg(F.collect_list("line_no").alias("kept"))
    )


def _compute_log_frequencies(texts: DataFrame) -> np.ndarray:
    """Compute log-scaled word frequencies over the corpus, using a fixed number of hashed counters."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**COUNTER_BITS, np.int64)
        for _, chunk in iter_document_chunks(batches):
            np.add.at(
                counts, line_prefixes.get_counter_indices(hash_words(chunk).hashes), 1
            )
        nonzero_idx = np.flatnonzero(counts)
        stripes, starts = np.unique(nonzero_idx // STRIPE, return_index=True)
        offsets = np.append(starts, len(nonzero_idx))
        packed_counts = {
            "counters": pack_binary_array(offsets, nonzero_idx.astype(np.int32)),
            "counts": pack_binary_array(offsets, counts[nonzero_idx]),
        }
        yield pa.record_batch({"stripe": stripes} | packed_counts)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**COUNTER_BITS, np.int64)
        for batch in batches:
            np.add.at(
                counts,
                unpack_binary_array(batch["counters"], np.int32),
                unpack_binary_array(batch["counts"], np.int64),
            )
        counts = counts.reshape(-1, STRIPE)
        stripes = np.flatnonzero(counts.any(axis=1))
        levels = np.ceil(
            np.log2(np.maximum(counts[stripes].ravel(), 1)) * LEVELS_PER_DOUBLING
        )
        levels = np.minimum(levels, 2**LEVEL_BITS - 1).astype(np.uint8)
        yield pa.record_batch(
            {
                "stripe": stripes,
                "levels": pack_binary_array(
                    np.arange(len(stripes) + 1) * STRIPE, levels
                ),
            }
        )

    partial_counts = texts.select("text").mapInArrow(
        count_words, "stripe long, counters binary, counts binary"
    )
    stripe_levels = (
        partial_counts.repartition("stripe")
        .mapInArrow(merge_counts, "stripe long, levels binary")
        .toArrow()
    )
    levels = np.zeros((2**COUNTER_BITS // STRIPE, STRIPE), np.uint8)
    levels[stripe_levels["stripe"].to_numpy()] = unpack_binary_array(
        stripe_levels["levels"], np.uint8
    ).reshape(-1, STRIPE)
    return levels.ravel()


def _summarize_distinct_lines(
    texts: DataFrame, levels: np.ndarray, similarity: JaccardThreshold
) -> DataFrame:
    """Deduplicate lines by a digest of their words and return the summary of each first occurrence."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, chunk in iter_document_chunks(batches):
            lines = b"\n".join(chunk).split(b"\n")
            row_idx, line_numbers = expand_segments(
                np.array([text.count(b"\n") + 1 for text in chunk])
            )
            for line_slice in bounded_slices(
                [len(line) for line in lines], MAX_CHUNK_BYTES, MAX_LINES
            ):
                words = hash_words(lines[line_slice])
                has_words = words.sizes > 0
                words = Tokens(words.hashes, sizes_to_offsets(words.sizes[has_words]))
                high_digest, low_digest = words.digests()
                key_columns = {
                    "high_digest": high_digest,
                    "low_digest": low_digest,
                    "doc_id": rows["doc_id"].take(row_idx[line_slice][has_words]),
                    "line_no": line_numbers[line_slice][has_words].astype(np.int32),
                }
                yield pa.record_batch(
                    key_columns
                    | line_prefixes.summarize_lines(words, levels, similarity)
                )

    lines = texts.mapInArrow(
        summarize_partition,
        "high_digest long, low_digest long, doc_id long, line_no int,"
        "size long, spare long, high_bits long, low_bits long, prefix binary",
    )
    digest_columns = lines.columns[:2]
    summary_columns = lines.columns[2:]
    return (
        lines.groupBy(digest_columns)
        .agg(F.min(F.struct(summary_columns)).alias("first"))
        .select("first.*")
    )


def _probe_prefix_index(lines: DataFrame, similarity: JaccardThreshold) -> DataFrame:
    """Return one row per prefix-token hit between two lines, plus the postings that need a second pass.

    A hit is the later line's posting, with the earlier line's key and the smaller ``size``. The postings of a
    frequent word are salted across several groups, so all of them need a second pass.
    """
    num_postings = (
        lines.agg(F.sum(F.octet_length("prefix"))).first()[0] or 0
    ) // line_prefixes.TOKEN_BYTES
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_groups = max(math.ceil(num_postings / GROUP_POSTINGS), 8 * num_partitions)
    salts_per_level = np.ceil(
        2 ** (np.arange(2**LEVEL_BITS) / LEVELS_PER_DOUBLING) / LIST_POSTINGS
    ).astype(np.uint64)

    def partition_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for postings in line_prefixes.iter_postings(batches):
            doc_id, line_no, token = (
                postings[name].astype(np.uint64) for name in (*LINE, "token")
            )
            salt = (
                mix64(doc_id * GOLDEN_GAMMA + line_no)
                % salts_per_level[token >> HASH_BITS]
            )
            group = (mix64(token + salt * GOLDEN_GAMMA) % num_groups).view(np.int64)
            order = np.argsort(group)
            starts = np.flatnonzero(run_start_mask(group[order]))
            payloads = pack_binary_array(
                np.append(starts, len(order)), postings.take(order)
            )
            yield pa.record_batch({"group": group[order[starts]], "parcel": payloads})

    def probe_group(payloads: pa.Table) -> pa.Table:
        records = unpack_binary_array(payloads["parcel"], POSTING_RECORD)
        postings = pa.table(
            {
                name: records[name].astype("i4" if name == "line_no" else "i8")
                for name in POSTING
            }
        )
        postings = postings.sort_by(
            [(name, "ascending") for name in ("token", "size", *LINE)]
        )
        larger, smaller, is_unresolved = line_prefixes.find_first_candidates(
            postings, similarity
        )
        doc_id, line_no = (postings[name].to_numpy() for name in LINE)
        smaller_is_earlier = (doc_id[smaller] < doc_id[larger]) | (
            doc_id[smaller] == doc_id[larger]
        ) & (line_no[smaller] < line_no[larger])
        earlier = np.where(smaller_is_earlier, smaller, larger)
        later = np.where(smaller_is_earlier, larger, smaller)
        prefix_hits = {
            name: postings[name].take(smaller if name == "size" else later)
            for name in POSTING
        }
        prefix_hits |= {
            "earlier_doc_id": doc_id[earlier],
            "earlier_line_no": line_no[earlier],
        }
        unresolved = postings.filter(
            is_unresolved
            | (salts_per_level[postings["token"].to_numpy() >> HASH_BITS] > 1)
        )
        return pa.concat_tables(
            [pa.table(prefix_hits), unresolved], promote_options="default"
        )

    packed_postings = lines.mapInArrow(partition_postings, "group long, parcel binary")
    return packed_postings.groupBy("group").applyInArrow(
        probe_group,
        "doc_id long, line_no int, token long, size long, reach long, high_bits long, low_bits long,"
        "earlier_doc_id long, earlier_line_no int",
    )


def _find_candidate_blocks(
    later: DataFrame, earlier: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Pair each ``later`` posting with every block containing an ``earlier`` posting that passes all filters."""

    def passes_filters(other: Column) -> Column:
        total_size = F.col("size") + other["size"]
        min_overlap = F.ceil(
            total_size * similarity.top / (similarity.top + similarity.bottom)
        )
        high_distance, low_distance = (
            F.bit_count(F.col(name).bitwiseXOR(other[name]))
            for name in ("high_bits", "low_bits")
        )
        is_earlier = F.struct(*(other[name].alias(name) for name in LINE)) < F.struct(
            *LINE
        )
        can_overlap = (
            F.least("size", "reach", other["size"], other["reach"]) >= min_overlap
        )
        return (
            can_overlap
            & (high_distance + low_distance <= total_size - 2 * min_overlap)
            & is_earlier
        )

    posting = F.struct(*(name for name in POSTING if name != "token"))
    posting_lists = stored(
        earlier.groupBy("bucket", "block").agg(F.collect_list(posting).alias("others")),
        "lists",
    )
    block_hits = later.join(posting_lists, "bucket").filter(
        F.exists("others", passes_filters)
    )
    return block_hits.select(
        *LINE,
        "block",
        F.ceil(F.col("size") * similarity.top / similarity.bottom).alias("size"),
    )


def _filter_by_prefix_overlap(
    prefix_hits: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Keep candidates whose number of prefix hits exceeds the prefix extension for the smaller ``size``."""
    min_overlap = F.ceil(F.min("size") * similarity.top / similarity.bottom)
    has_enough_hits = F.count("*") > F.floor(
        min_overlap / line_prefixes.SHARED_WORDS_PER_SPARE
    )
    return (
        prefix_hits.groupBy(prefix_hits.drop("size").columns)
        .agg(has_enough_hits.alias("enough"))
        .filter("enough")
        .drop("enough")
    )


def _fetch_line_text(line_keys: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up the ``line`` text for each (``doc_id``, ``line_no``) in ``line_keys``."""
    line_numbers = line_keys.groupBy("doc_id").agg(
        F.collect_set("line_no").alias("line_no")
    )
    selected_lines = bind_once(
        F.split("text", "\n"),
        lambda lines: F.transform("line_no", lambda line_no: F.get(lines, line_no)),
    )
    lines_by_doc = (
        texts.join(line_numbers, "doc_id")
        .select("doc_id", "line_no", selected_lines.alias("line"))
        .dropDuplicates(["doc_id"])
    )
    return lines_by_doc.select("doc_id", F.inline(F.arrays_zip("line_no", "line")))


def _verify_pairs(
    candidate_pairs: DataFrame, line_texts: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Return the distinct later-line keys of candidate pairs whose exact Jaccard similarity meets the threshold."""

    @F.arrow_udf("boolean")
    def is_match(later: pa.Array, earlier: pa.Array) -> pa.Array:
        pairs = zip(to_utf8_bytes(later), to_utf8_bytes(earlier))
        return pa.array(
            [
                similarity.holds(set(split_words(left)), set(split_words(right)))
                for left, right in pairs
            ],
            "bool",
        )

    pairs = candidate_pairs.join(
        line_texts.toDF(*EARLIER_LINE, "earlier_line"), EARLIER_LINE
    ).join(line_texts, LINE)
    return pairs.filter(is_match("line", "earlier_line")).select(LINE).distinct()


def _verify_in_blocks(
    candidate_blocks: DataFrame,
    blocks: DataFrame,
    line_texts: DataFrame,
    similarity: JaccardThreshold,
) -> DataFrame:
    """Return the keys of candidate lines that meet the threshold with an earlier line in a candidate ``block``."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            duplicates = [
                find_duplicates(block_pair["left"].values, block_pair["right"].values)
                for block_pair in batch.to_struct_array()
            ]
            yield pa.RecordBatch.from_struct_array(pa.concat_arrays(duplicates)).select(
                LINE
            )

    def find_duplicates(
        later: pa.StructArray, earlier: pa.StructArray
    ) -> pa.StructArray:
        jaccard = jaccard_matrix(
            *(
                hash_words(to_utf8_bytes(side.field("line")))
                for side in (later, earlier)
            )
        )
        doc_id, line_no = (later.field(name).to_numpy()[:, None] for name in LINE)
        other_doc_id, other_line_no = (earlier.field(name).to_numpy() for name in LINE)
        is_earlier = (other_doc_id < doc_id) | (other_doc_id == doc_id) & (
            other_line_no < line_no
        )
        return later.filter(
            (is_earlier & (jaccard >= similarity.top / similarity.bottom)).any(axis=1)
        )

    candidates = candidate_blocks.withColumnRenamed("block", "right_block").join(
        blocks, LINE
    )
    block_pairs = stored(
        candidates.select(F.col("block").alias("left_block"), "right_block").distinct(),
        "tiles",
    )
    right_lines = blocks.join(
        block_pairs.select(F.col("right_block").alias("block")), "block", "left_semi"
    )
    left = collect_block_members(
        blocks.join(candidate_blocks, LINE, "left_semi").join(line_texts, LINE),
        *LINE,
        "line",
    )
    right = collect_block_members(right_lines.join(line_texts, LINE), *LINE, "line")
    return join_block_members(block_pairs, left, right).mapInArrow(
        verify_partition, "doc_id long, line_no int"
    )
