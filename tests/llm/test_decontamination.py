"""Tests for winnowing-based decontamination, checked against a brute-force sliding-window search."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from meterlake.llm import queries, queries_sql
from meterlake.llm.decontamination import (
    drop_contaminated,
    find_contaminated_spans,
    winnow,
)
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    SCHEMAS,
    TEXTS_WITHOUT_WORDS,
    assert_matches_sql,
    documents,
    generate_text,
    words,
    write_tables,
)


@given(st.lists(st.integers(0, 5), max_size=40), st.integers(1, 6))
def test_winnow_selects_rightmost_minimum_per_window(hashes, width):
    windows = [range(start, start + width) for start in range(len(hashes) - width + 1)]
    expected = sorted(
        {min(reversed(window), key=hashes.__getitem__) for window in windows}
    )
    assert winnow(np.array(hashes, np.uint64), width).tolist() == expected


def find_contaminated_words(
    text: str | None, items: list[tuple], window: int
) -> set[tuple[int, int]]:
    tokens, hits = words(text), set()
    for item_id, item_text in items:
        size = min(len(words(item_text)), window)
        ngrams = {
            tuple(words(item_text)[i : i + size])
            for i in range(len(words(item_text)) - size + 1)
        }
        starts = [
            i for i in range(len(tokens)) if tuple(tokens[i : i + size]) in ngrams
        ]
        hits |= {
            (item_id, position)
            for start in starts
            for position in range(start, start + size)
        }
    return hits


@pytest.mark.parametrize(
    "window, broadcast_bytes",
    [(10, 2**23), (10, 0), (7, 2**23), (7, 1500), (1, 2**23), (1, 0)],
)
def test_contaminated_spans_match_brute_force(spark, window, broadcast_bytes):
    """Use a tiny vocabulary so that near misses, overlaps and repeats are frequent."""
    rng = random.Random(window)
    item_texts = [
        generate_text(rng, length, 3 if length > 5 else 9)
        for length in [*range(1, 14), 30, 60, 90]
    ]
    items = list(enumerate([*item_texts, *TEXTS_WITHOUT_WORDS, "Wé1 " * 50]))
    rows = list(
        enumerate(
            [
                generate_text(rng, rng.randrange(60), rng.choice([2, 3, 9]))
                for _ in range(300)
            ]
            + TEXTS_WITHOUT_WORDS
        )
    )
    spans_df = find_contaminated_spans(
        documents(spark, rows),
        make_df(spark, items, SCHEMAS["benchmark"]),
        window,
        broadcast_bytes,
    )
    for (doc_id, text), result in zip(rows, sorted(spans_df.collect()), strict=True):
        expected_hits = find_contaminated_words(text, items, window)
        assert {
            (span.item_id, position)
            for span in result.spans
            for position in range(span.start, span.end)
        } == expected_hits
        assert (result.doc_id, result.n_words, result.n_hit) == (
            doc_id,
            len(words(text)),
            len({p for _, p in expected_hits}),
        )


def test_decontamination_handles_edge_cases(spark):
    passage = "one two three four five six seven eight nine ten"
    items = [
        ("x", f"zero {passage}"),
        ("x", f"zero {passage}"),
        (None, "Rare pair"),
        ("y", None),
    ]
    benchmark_df = make_df(spark, items, "item_id string, text string")
    long_text = f"{generate_text(random.Random(0), 200_000)} {passage.upper()}"
    rows = [
        (1, long_text),
        (2, passage[4:]),
        (2, passage[4:]),
        (3, None),
        (4, "rare"),
        (5, "pair"),
        (None, "a rare pair"),
    ]
    clean_df = drop_contaminated(documents(spark, rows), benchmark_df)
    assert clean_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert collect_sorted_rows(clean_df, "doc_id") == [(2,), (2,), (3,), (4,), (5,)]
    assert drop_contaminated(
        documents(spark, rows), benchmark_df.limit(0)
    ).count() == len(rows)
    assert find_contaminated_spans(documents(spark, []), benchmark_df).count() == 0


def test_join_fallback_matches_broadcast_result(spark, as_if_huge):
    """A third of the documents quote one benchmark item, so both joins have hot keys."""
    rng = random.Random(3)
    quoted_item = generate_text(rng, 40)
    short_item = "Rare pair"
    items = [
        ("x", quoted_item),
        ("x", quoted_item),
        ("x", f"{quoted_item} more"),
        (None, short_item),
        ("y", None),
        ("z", "?!"),
    ]
    texts = [
        f"{generate_text(rng, 30)} {quoted_item * (i % 3 == 0)} {generate_text(rng, 5)}"
        for i in range(300)
    ]
    rows = [
        *enumerate(
            [
                *texts,
                *TEXTS_WITHOUT_WORDS,
                f"{generate_text(rng, 50_000)} {short_item} {short_item}",
            ]
        ),
        (0, texts[0]),
        (None, quoted_item),
    ]
    docs_df = documents(spark, rows)
    benchmark_df = make_df(spark, items, "item_id string, text string")
    joined_rows = (
        find_contaminated_spans(docs_df, benchmark_df, broadcast_bytes=0)
        .sort("doc_id")
        .collect()
    )
    assert (
        joined_rows
        == find_contaminated_spans(docs_df, benchmark_df).sort("doc_id").collect()
    )
    assert sum(row.n_hit > 0 for row in joined_rows) == 102
    assert (
        find_contaminated_spans(
            documents(spark, []), benchmark_df, broadcast_bytes=0
        ).count()
        == 0
    )


def test_benchmark_overlap_matches_reference_sql(spark, medium_data, tmp_path):
    items = [(2, "a b"), (10, "b c"), (10, "x"), (None, "c d"), (3, None)]
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate(["A b c d x", "c d", *TEXTS_WITHOUT_WORDS])
    ]
    for data_dir in (
        medium_data,
        write_tables(tmp_path, documents=rows, benchmark=items),
    ):
        assert_matches_sql(
            queries.benchmark_overlap(spark, data_dir),
            queries_sql.BENCHMARK_OVERLAP,
            data_dir,
        )
