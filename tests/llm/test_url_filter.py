"""Tests for URL filtering: rules against reference SQL, and logistic regression against held-out URLs and a NumPy fit."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlake.llm import queries, queries_sql
from meterlake.llm.frames import read_table
from meterlake.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    UrlModel,
    apply_rules,
    classify_urls,
    extract_url_features,
)
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    assert_matches_sql,
    documents,
    write_tables,
)

LABELLED_SCHEMA = "url string, verdict string"
# Synthetic test URLs.
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://org/",
    "http://example.org",
    "http://notexample.org/es/1",
    "HTTP://WWW.Example.ORG/en/12?x=/es/#y",
    "http://example.org/EN/1",
    "http://example.org:80/es/",
    "http://É.com/de/a\nb",
    "http://a.com?u=http://example.org/es/",
    "http://a.xcom/fr/",
    "http://a.com/fr/" + "long/" * 20_000,
]


def test_url_rules_match_reference_sql(spark, medium_data, tmp_path):
    edge_case_dir = write_tables(
        tmp_path,
        pages=[(page_id, url, None) for page_id, url in enumerate(EDGE_CASE_URLS)],
    )
    for data_dir in (medium_data, edge_case_dir):
        verdicts_df = apply_rules(
            read_table(spark, data_dir, "pages"), queries.URL_RULES
        )
        assert_matches_sql(
            verdicts_df.drop("url", "html"), queries_sql.URL_RULE_VERDICTS, data_dir
        )


def test_url_model_classifies_held_out_urls_and_matches_reference_logistic_regression(
    spark, capsys
):
    rng = random.Random(7)
    # Synthetic URL patterns and labels.
    patterns = [
        ("http://casino{}.test/a/{}", BLOCK),
        ("http://shop{}.test/pills/{}", BLOCK),
        ("http://wiki{}.test/a/{}", ALLOW),
        ("http://shop{}.test/books/{}", ALLOW),
    ]
    sampled_patterns = enumerate(rng.choices(patterns, k=400))
    rows = [
        (pattern.format(rng.randrange(99), i), verdict)
        for i, (pattern, verdict) in sampled_patterns
    ]
    training_rows = rows[:200] * 2 + [(None, BLOCK), ("http://wiki.test/", None)]
    model = UrlModel.fit(
        make_df(spark, training_rows, LABELLED_SCHEMA),
        features=256,
        steps=30,
        penalty=0.02,
    )

    classified_df = classify_urls(
        make_df(spark, rows[200:], "url string, truth string"), [], model
    )
    assert all(
        label == verdict
        for label, verdict in collect_sorted_rows(classified_df, "truth", "verdict")
    )
    classified_df.explain()
    assert "Python" not in capsys.readouterr().out

    examples = collect_sorted_rows(
        make_df(spark, rows[:200], LABELLED_SCHEMA).select(
            extract_url_features(F.col("url"), 256), "verdict"
        )
    )
    design_matrix = np.array(
        [
            np.bincount(features, minlength=256) / len(features) ** 0.5
            for features, _ in examples
        ]
    )
    is_blocked = np.array([verdict == BLOCK for _, verdict in examples])
    weights = np.zeros(256)
    for _ in range(2000):
        weights -= (
            design_matrix.T
            @ (1 / (1 + np.exp(-design_matrix @ weights)) - is_blocked)
            / len(design_matrix)
            + 0.02 * weights
        )
    assert model.weights == pytest.approx(weights, abs=0.05)


def test_classify_urls_handles_edge_cases(spark):
    untrained_model = UrlModel.fit(make_df(spark, [], LABELLED_SCHEMA))
    urls_df = documents(
        spark, [(url, "old") for url in EDGE_CASE_URLS * 2], LABELLED_SCHEMA
    )
    classified_df = classify_urls(
        urls_df,
        [Rule(ALLOW, "a.com", "/f"), Rule(BLOCK, "com", "/fr/")],
        untrained_model,
    )
    assert classified_df.columns == [
        "url",
        "verdict",
        *CONFLICTING_COLUMN_NAMES,
        "host",
        "path",
        "rule",
        "block_probability",
    ]
    assert (
        collect_sorted_rows(classified_df, "rule", "verdict")
        == [(None, ALLOW)] * 26 + [("com/fr/", BLOCK)] * 2
    )
    assert classify_urls(urls_df.limit(0), [], untrained_model).count() == 0
