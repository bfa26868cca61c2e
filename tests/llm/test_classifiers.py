"""Tests for the language and quality models: held-out accuracy, reference implementations and edge cases."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlake.llm import queries
from meterlake.llm.frames import read_table
from meterlake.llm.language import (
    LanguageModel,
    SpectrumKernel,
    filter_by_language_score,
    normalize_flags,
)
from meterlake.llm.quality import QualityModel, predict_weighted_knn
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    SCHEMAS,
    TEXTS_WITHOUT_WORDS,
    documents,
    generate_text,
    write_tables,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "aa": "ka ki ko na ni no",
    "bb": "sch ung ach ein ver",
    "cc": "же ни ще по да",
}


def generate_language_text(rng: random.Random, lang: str, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def generate_labelled_rows(num_rows: int) -> list[tuple]:
    rng = random.Random(2)
    return [
        (doc_id, generate_language_text(rng, lang, 20), lang)
        for doc_id, lang in enumerate(rng.choices([*SYLLABLES], k=num_rows))
    ]


def test_predicts_held_out_languages_without_label_leakage(
    spark, medium_data, tmp_path
):
    docs = collect_sorted_rows(read_table(spark, medium_data, "documents"))
    predictions = collect_sorted_rows(queries.document_languages(spark, medium_data))
    is_correct = [
        doc[2] == lang
        for doc, (_, held_out, lang, _) in zip(docs, predictions, strict=True)
        if held_out
    ]
    assert 150 < len(is_correct) < 250 and np.mean(is_correct) > 0.98
    mislabelled_docs = [
        (*doc[:2], "xx" if row[1] else doc[2], None, None)
        for doc, row in zip(docs, predictions)
    ]
    rerun_predictions = collect_sorted_rows(
        queries.document_languages(
            spark, write_tables(tmp_path, documents=mislabelled_docs)
        )
    )
    assert [row[:3] for row in rerun_predictions] == [row[:3] for row in predictions]


def test_spectrum_kernel_counts_shared_ngrams_of_all_lengths():
    def extract_ngrams(text: str) -> set[str]:
        return {
            f" {text} "[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(text) + 3 - n)
        }

    left_vector, right_vector = normalize_flags(
        SpectrumKernel(3, 22).presence([b"Banana", b"bandana"])
    )
    num_shared = len(extract_ngrams("banana") & extract_ngrams("bandana"))
    assert left_vector @ right_vector == pytest.approx(
        num_shared
        / (len(extract_ngrams("banana")) * len(extract_ngrams("bandana"))) ** 0.5
    )


def test_language_model_matches_exact_kernel_ridge_when_all_texts_are_landmarks(spark):
    rows = generate_labelled_rows(40)
    model = LanguageModel.fit(
        documents(spark, rows, LABELLED_SCHEMA), landmarks=40, ridge=0.1
    )
    x_train = normalize_flags(
        model.kernel.presence([text.encode() for _, text, _ in rows])
    )
    y_train = np.array(
        [[lang == name for name in model.languages] for _, _, lang in rows], float
    )
    x_test = normalize_flags(model.kernel.presence([b"kano schung", "даже".encode()]))
    expected = (
        x_test
        @ x_train.T
        @ np.linalg.solve(x_train @ x_train.T + 0.1 * np.eye(40), y_train)
    )
    assert x_test @ model.weights == pytest.approx(expected, abs=1e-3)


def test_language_model_samples_rare_languages_and_handles_edge_cases(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, generate_language_text(rng, "aa", 20), "aa")
        for doc_id in range(100, 700)
    ] + generate_labelled_rows(30) * 2
    invalid_rows = [
        (None, "kaki", "xx"),
        (31, None, "xx"),
        (32, "123", "xx"),
        (33, "kaki", None),
    ]
    model = LanguageModel.fit(
        documents(spark, rows + invalid_rows, LABELLED_SCHEMA),
        max_rows=24,
        landmarks=12,
    )
    assert model.languages == [*SYLLABLES]
    docs_df = documents(
        spark,
        list(
            enumerate(
                [
                    *TEXTS_WITHOUT_WORDS,
                    "12 €",
                    "ЩЕДА",
                    "1 " * 300_000 + generate_language_text(rng, "bb", 50),
                ]
            )
        ),
    )
    predictions = collect_sorted_rows(
        docs_df.withColumn("prediction", model.predict(F.col("text"))),
        "doc_id",
        "prediction.*",
    )
    assert [row[1:] for row in predictions[:5]] == [("und", 0.0)] * 5
    assert [row[1] for row in predictions[5:]] == ["cc", "bb"] and all(
        0.5 < row[2] <= 1 for row in predictions[5:]
    )
    filtered_df = filter_by_language_score(docs_df, model)
    assert filtered_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
    ] and collect_sorted_rows(filtered_df, "doc_id") == [(5,), (6,)]
    assert (
        filter_by_language_score(
            docs_df, LanguageModel.fit(documents(spark, [], LABELLED_SCHEMA))
        ).count()
        == 0
    )


def test_predicts_held_out_quality_without_label_leakage(spark, medium_data, tmp_path):
    labels = dict(
        collect_sorted_rows(
            read_table(spark, medium_data, "labels"), "doc_id", "quality"
        )
    )
    scored_rows = collect_sorted_rows(queries.document_quality(spark, medium_data))
    for quality in (0, 1):
        predictions = [
            prediction
            for doc_id, held_out, _, prediction in scored_rows
            if held_out and labels.get(doc_id) == quality
        ]
        assert (
            len(predictions) > 8 and predictions.count(quality) / len(predictions) > 0.9
        )
    flipped_labels = [
        (doc_id, labels[doc_id] ^ held_out)
        for doc_id, held_out, _, _ in scored_rows
        if doc_id in labels
    ]
    mislabelled_dir = write_tables(
        tmp_path,
        documents=collect_sorted_rows(read_table(spark, medium_data, "documents")),
        labels=flipped_labels,
    )
    rescored_rows = collect_sorted_rows(
        queries.document_quality(spark, mislabelled_dir)
    )
    assert [row[2] for row in rescored_rows] == pytest.approx(
        [row[2] for row in scored_rows], abs=1e-3
    )


def test_knn_weights_votes_by_cosine_similarity_and_includes_ties_at_rank_k():
    similarities = np.array(
        [
            [0.9, 0.6, 0.1, 0.2],
            [0.8, 0.4, 0.4, 0.1],
            [-0.5, 0.0, 0.3, -0.1],
            [0.0, 0.0, 0.0, 0.0],
        ]
    )
    assert predict_weighted_knn(
        similarities, np.array([1.0, 0, 1, 0]), 2
    ) == pytest.approx([0.9 / 1.5, 1.2 / 1.6, 1, 0])


def test_quality_model_matches_brute_force_knn_and_handles_edge_cases(spark):
    rng = random.Random(6)
    # The low-quality examples are deliberately garbled synthetic text.
    texts = [
        (
            generate_text(rng, 60)
            if doc_id % 2
            else generate_text(rng, 60).upper().replace(" ", "!! ")
        )
        for doc_id in range(60)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(40)] * 2 + [
        (41, None),
        (None, 1),
        (999, 0),
    ]
    docs_df = documents(
        spark,
        [
            *enumerate(texts + [generate_text(rng, 200_000)] + TEXTS_WITHOUT_WORDS),
            (0, texts[0]),
        ],
    )
    model = QualityModel.fit(
        docs_df, make_df(spark, labels, SCHEMAS["labels"]), dimensions=8
    )
    scores = [
        score
        for _, score in collect_sorted_rows(
            docs_df.select("doc_id", model.score(F.col("text"), 25)).distinct()
        )
    ]
    vectors = model.space.embed([text.encode() for text in texts])
    for vector, score in zip(vectors, scores):
        neighbours = sorted(
            ((vector @ vectors[doc_id], doc_id % 2) for doc_id in range(40)),
            reverse=True,
        )[:25]
        assert score == pytest.approx(
            sum(sim * label for sim, label in neighbours)
            / sum(sim for sim, _ in neighbours),
            abs=1e-3,
        )
    assert (
        [round(score) for score in scores[:60]] == [0, 1] * 30
        and 0 < scores[60] <= 1
        and scores[61:] == [0] * 4
    )
    untrained_model = QualityModel.fit(docs_df, make_df(spark, [], SCHEMAS["labels"]))
    assert collect_sorted_rows(
        docs_df.select(untrained_model.score(F.col("text"))).distinct()
    ) == [(0,)]
