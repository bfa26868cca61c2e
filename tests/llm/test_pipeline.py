"""Tests for the corpus pipeline on known bad documents, and for the predefined queries on empty tables."""

import random

import pytest

import corpus_pipeline
from meterlake.llm import queries
from meterlake.llm.frames import stored
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import SCHEMAS, documents, generate_text, write_tables


def test_each_stage_drops_expected_rows_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(11)
    lines = [generate_text(rng, 40, 10**6) for _ in range(12)]
    clean_texts = {1: "\n".join(lines[:4]), 2: lines[4], 3: generate_text(rng, 100_000)}
    dirty_texts = {
        10: None,
        11: "",
        12: "123 ...",
        20: clean_texts[1],
        21: f"{lines[4]}\n{lines[5]}",
        30: " ".join(lines[:4]),
        40: f"{lines[6]} {lines[7]}",
    }
    rows = [
        (doc_id, text, "aa" if doc_id > 1 else None, None, None)
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    data_dir = write_tables(tmp_path, documents=rows, benchmark=[(1, lines[7])])

    docs_df, doc_ids_by_stage = (
        documents(spark, rows + rows[1:2], SCHEMAS["documents"]),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, data_dir)
        assert result_df.dtypes == docs_df.dtypes
        docs_df = stored(result_df, "stage")
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")]
        )
    assert doc_ids_by_stage == [
        [1, 2, 2, 3, 20, 21, 30, 40],
        [1, 2, 2, 3, 21, 30, 40],
        [1, 2, 2, 3, 21, 40],
        [1, 2, 2, 3, 21],
    ]
    expected_texts = clean_texts | {21: lines[5]}
    assert collect_sorted_rows(docs_df.distinct(), "doc_id", "text", "n_chars") == [
        (i, text, len(text)) for i, text in expected_texts.items()
    ]
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir).filter("piece = 0"), "doc_id"
    ) == [(1,), (2,), (3,), (21,)]


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.document_languages,
        queries.document_licenses,
        queries.archived_pages,
        queries.url_verdicts,
        queries.benchmark_overlap,
        queries.document_quality,
    ],
)
def test_empty_tables_return_empty_results(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []
