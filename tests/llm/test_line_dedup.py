"""Tests for line deduplication, checked against a brute-force pairwise comparison."""

import random

import pytest

from meterlake.llm import blocks, line_dedup
from meterlake.llm.line_dedup import dedup_lines
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    TEXTS_WITHOUT_WORDS,
    documents,
    apply_random_edits,
    jaccard,
    generate_text,
    words,
)


def deduplicate_lines_brute_force(rows: list[tuple], threshold: float) -> list[tuple]:
    seen_token_sets, results = [], []
    for doc_id, text in sorted(rows):
        lines, removed_lines = [] if text is None else text.split("\n"), []
        for line_no, line in enumerate(lines):
            if tokens := set(words(line)):
                if any(
                    jaccard(tokens, other) >= threshold for other in seen_token_sets
                ):
                    removed_lines.append(line_no)
                seen_token_sets.append(tokens)
        deduplicated_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed_lines
        )
        results.append(
            (
                doc_id,
                None if text is None else deduplicated_text,
                len(lines),
                removed_lines,
            )
        )
    return results


def corpus(seed: int) -> list[tuple]:
    """Generate documents of short and long lines, mostly edited copies with similarity on either side of the threshold."""
    rng = random.Random(seed)
    lines = [
        generate_text(rng, length, rng.choice([12, 5000]))
        for length in [1, 2, 3, 5, 8, 13, 30, 90, 700] * 12
    ]
    for _ in range(600):
        line = rng.choice(lines)
        lines.append(
            apply_random_edits(rng, line, rng.randrange(line.count(" ") // 5 + 2))
        )
    template = generate_text(rng, 25)
    lines += [
        apply_random_edits(rng, template, rng.randrange(6)) for _ in range(350)
    ] + ["", "***"] * 5
    rng.shuffle(lines)
    texts = [
        "\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)
    ] + TEXTS_WITHOUT_WORDS
    return list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


@pytest.mark.parametrize(
    "threshold, list_postings", [(0.8, 50_000), (0.8, 20), (0.5, 50_000), (1.0, 50_000)]
)
def test_dedup_lines_matches_brute_force(
    spark, as_if_huge, monkeypatch, threshold, list_postings
):
    monkeypatch.setattr(line_dedup, "LIST_POSTINGS", list_postings)
    monkeypatch.setattr(blocks, "BLOCK_SETS", 32)
    rows = corpus(list_postings)
    result_df = dedup_lines(documents(spark, rows), threshold)
    assert collect_sorted_rows(
        result_df, "doc_id", "text", "n_lines", "removed_lines"
    ) == deduplicate_lines_brute_force(rows, threshold)


def test_dedup_lines_handles_edge_cases(spark):
    long_line = " ".join(f"w{i}" for i in range(150_000))
    many_lines = "\n".join(f"l{i % 5000}" for i in range(10_000))
    rows = [
        (None, "a b c d", 0),
        (1, "a b c d\n\nD, c, B, a!", 0),
        (2, "a b c d e\na b c x", 0),
        (2, "a b c d e\na b c x", 0),
        (3, None, 0),
        (4, f"{long_line}\n{long_line} more", 0),
        (5, many_lines, 0),
    ]
    result_df = dedup_lines(
        documents(spark, rows, "doc_id long, text string, n_lines int")
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "n_lines",
        *CONFLICTING_COLUMN_NAMES,
        "removed_lines",
    ]
    assert collect_sorted_rows(
        result_df, "doc_id", "text", "n_lines", "removed_lines", "row"
    ) == [
        (None, "a b c d", 1, [], "row"),
        (1, "a b c d\n", 3, [2], "row"),
        (2, "a b c x", 2, [0], "row"),
        (2, "a b c x", 2, [0], "row"),
        (3, None, 0, [], "row"),
        (4, long_line, 2, [1], "row"),
        (
            5,
            many_lines[: len(many_lines) // 2],
            10_000,
            list(range(5000, 10_000)),
            "row",
        ),
    ]


def test_dedup_lines_handles_empty_input_and_rejects_zero_threshold(spark):
    assert dedup_lines(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        dedup_lines(documents(spark, []), 0)
