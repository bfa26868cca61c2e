"""Tests for license detection: exact phrase matching against reference SQL, and fuzzy matching of reworded notices."""

import random

from meterlake.llm import queries, queries_sql
from meterlake.llm.license_templates import NOTICES, LicenseTemplate
from meterlake.llm.licenses import scan_licenses
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    TEXTS_WITHOUT_WORDS,
    assert_matches_sql,
    documents,
    generate_text,
    write_tables,
)


def detect_license_labels(spark, texts: list[str]) -> list[set[str]]:
    scanned_df = scan_licenses(documents(spark, list(enumerate(texts))))
    return [
        set(labels)
        for _, labels in collect_sorted_rows(scanned_df, "doc_id", "matches.label")
    ]


def test_exact_phrase_detection_matches_reference_sql(spark, medium_data, tmp_path):
    rng = random.Random(5)
    fragments = "under the|MIT license|under|Apache License,|version 2.0|version 20|CC BY|nc|cc|É".split(
        "|"
    )
    texts = [
        rng.choice(" -\n").join(rng.choices(fragments, k=rng.randrange(12)))
        for _ in range(400)
    ] + TEXTS_WITHOUT_WORDS
    random_data_dir = write_tables(
        tmp_path,
        documents=[(i, text, None, None, None) for i, text in enumerate(texts)],
    )
    for data_dir in (medium_data, random_data_dir):
        licenses_df = queries.document_licenses(spark, data_dir)
        assert_matches_sql(
            licenses_df.drop("labels", "score"), queries_sql.LICENSE_PHRASES, data_dir
        )
        for base_labels, labels, score in collect_sorted_rows(
            licenses_df, "base_labels", "labels", "score"
        ):
            assert {*base_labels.split(",")} <= {"", *labels.split(",")} and (
                0.6 <= score <= 1 if labels else score == 0
            )


def test_each_notice_matches_only_its_own_label(spark):
    rng = random.Random(1)
    texts = [
        f"{generate_text(rng, 30)}\n{notice.text}.\n{generate_text(rng, 30)}"
        for notice in NOTICES
    ]
    assert detect_license_labels(spark, texts) == [{notice.label} for notice in NOTICES]


def test_reworded_notices_match_only_if_key_phrases_are_intact(spark):
    # Synthetic variations of real license notices.
    cases = {
        "Redistribution and use in source and binary forms, with modification, are permitted provided that these "
        "following conditions are met": {"bsd"},
        "Redistribution and use in source and binary forms, with or without modification, are NOT permitted provided "
        "that the following conditions are met": set(),
        "GNU General Public License (GPL), version 3": {"gpl-3"},
        "under the GNU General Public License, version 4": set(),
        "rights all reserved": set(),
    }
    assert detect_license_labels(spark, list(cases)) == list(cases.values())


def test_scan_licenses_handles_edge_cases(spark):
    rows = [
        (None, "la la la"),
        (1, "la la"),
        (1, "la la"),
        (2, "la"),
        (3, "x " * 300_000 + "LA-LA"),
        (4, None),
    ]
    scanned_df = scan_licenses(
        documents(spark, rows), [LicenseTemplate("twice", "la la")]
    )
    assert collect_sorted_rows(scanned_df, "doc_id", "n_words", "matches.start") == [
        (None, 3, [0, 1]),
        (1, 2, [0]),
        (1, 2, [0]),
        (2, 1, []),
        (3, 300_002, [300_000]),
        (4, 0, []),
    ]
    assert scan_licenses(documents(spark, [])).count() == 0
