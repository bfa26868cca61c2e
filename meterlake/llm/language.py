"""Language identification with a string kernel.

The blended-spectrum presence kernel counts the distinct byte n-grams, of every length up to a limit, that two texts
share, normalized so that each text has a self-similarity of 1. A one-vs-rest kernel ridge regression is fitted per
language. The Nystrom method restricts the solutions to the span of a few landmark texts, so that tasks only sum a
small system of normal equations (Popescu and Ionescu, 2013; Williams and Seeger, 2001).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets
from meterlake.llm.batches import iter_document_chunks, make_text_udf
from meterlake.llm.frames import stored
from meterlake.llm.training import (
    load_arrays,
    save_arrays,
    sum_over_batches,
    materialize_sample_texts,
)
from meterlake.llm.words import NORMALIZATION_TABLE

UNDETERMINED = "und"
MATMUL_BATCH_SIZE = 32


@dataclass(frozen=True)
class SpectrumKernel:
    """N-grams of 1 to ``max_order`` bytes of the lower-cased text, hashed to ``2 ** hash_bits`` features."""

    max_order: int = 5
    hash_bits: int = 16

    def presence(self, texts: list[bytes]) -> np.ndarray:
        """Return one row of n-gram presence flags per text. Punctuation is treated as spaces."""
        padded = [
            b" %b " % text.decode(errors="replace").lower().encode() for text in texts
        ]
        data = np.frombuffer(b"".join(padded).translate(NORMALIZATION_TABLE), np.uint8)
        bounds = sizes_to_offsets([len(text) for text in padded]).tolist()
        flags = np.zeros((len(texts), 2**self.hash_bits), bool)
        hashes = np.ones(len(data) + 1, np.uint32)
        for offset in range(self.max_order):
            hashes = (hashes[:-1] + data[offset:]) * np.uint32(GOLDEN_GAMMA >> 32)
            features = (hashes >> (32 - self.hash_bits)).astype(np.intp)
            for row, start, end in zip(flags, bounds, bounds[1:]):
                row[features[start : max(start, end - offset)]] = True
        return flags


def normalize_flags(flags: np.ndarray) -> np.ndarray:
    """L2-normalize each row of presence flags so that dot products give the kernel values."""
    counts = np.array([np.count_nonzero(row) for row in flags], np.float32)
    return flags * counts[:, None] ** -0.5


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier whose ``weights`` are the landmark vectors times their coefficients, one column per language.

    Precomputing this product gives the same decision values as evaluating the kernel against every landmark.
    """

    kernel: SpectrumKernel
    languages: list[str]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_rows: int = 4096,
        landmarks: int = 256,
        ridge: float = 0.01,
        kernel: SpectrumKernel = SpectrumKernel(),
    ) -> LanguageModel:
        """Train on the full ``text`` and the ``lang`` label of at most ``max_rows`` documents.

        Documents are sampled by a hash of ``doc_id``, balanced across languages as far as the data allows. Rows with
        a null in any of the three columns or without a letter are skipped, and duplicate rows are used once. With no
        training data, the model labels every text as undetermined.
        """
        valid_docs = (
            docs.select("doc_id", "text", "lang")
            .dropna()
            .filter(has_letter(F.col("text")))
        )
        rank = F.row_number().over(
            Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"))
        )
        ranked = _presample_by_language(
            valid_docs.select("doc_id", "lang").distinct(), max_rows
        ).withColumn("turn", rank)
        sample = materialize_sample_texts(
            ranked.orderBy("turn", "lang").limit(max_rows), docs
        )
        languages = sorted(
            row.lang for row in sample.select("lang").distinct().collect()
        )
        if not languages:
            return cls(
                kernel, [UNDETERMINED], np.zeros((2**kernel.hash_bits, 1), np.float32)
            )

        packed_landmarks = _extract_packed_flags(sample, landmarks, kernel)
        n_landmarks = len(packed_landmarks)

        def compute_normal_equations(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[np.ndarray]:
            basis = normalize_flags(np.unpackbits(packed_landmarks, axis=1))
            for rows, texts in iter_document_chunks(batches, 2 * MATMUL_BATCH_SIZE):
                kernel_matrix = (
                    normalize_flags(kernel.presence(texts)) @ basis.T
                ).astype(np.float64)
                targets = np.array(rows["lang"].to_pylist())[:, None] == np.array(
                    languages
                )
                yield kernel_matrix.T @ np.hstack([kernel_matrix, targets])

        sums = sum_over_batches(
            sample,
            (n_landmarks, n_landmarks + len(languages)),
            compute_normal_equations,
        )
        basis = normalize_flags(np.unpackbits(packed_landmarks, axis=1))
        system = sums[:, :n_landmarks] + ridge * (
            basis @ basis.T + 1e-4 * np.eye(n_landmarks)
        )
        coefficients = np.linalg.solve(system, sums[:, n_landmarks:]).astype(np.float32)
        return cls(kernel, languages, basis.T @ coefficients)

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the model to a new directory for later inference on texts without a ``lang`` label."""
        save_arrays(
            spark,
            location,
            kernel=astuple(self.kernel),
            languages=self.languages,
            weights=self.weights,
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> LanguageModel:
        kernel, languages, weights = load_arrays(
            spark, location, "kernel", "languages", "weights"
        )
        return cls(SpectrumKernel(*kernel.tolist()), languages.tolist(), weights)

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang_pred`` and ``score``, that language's fraction of all positive decision values.

        A null text, or one without a letter, is ``und`` with score 0. Ties are broken alphabetically by language.
        Texts are never truncated.
        """
        kernel = self.kernel
        languages = self.languages
        weights = self.weights

        def classify(texts: list[bytes]) -> dict:
            decision_values = normalize_flags(kernel.presence(texts)) @ weights
            positive_values = np.maximum(decision_values, 0).astype(np.float64)
            score = positive_values.max(axis=1) / np.maximum(
                positive_values.sum(axis=1), 1e-12
            )
            return {
                "lang_pred": np.take(languages, decision_values.argmax(axis=1)),
                "score": score.round(4),
            }

        prediction = make_text_udf(
            classify, "lang_pred string, score double", MATMUL_BATCH_SIZE
        )(text)
        undetermined = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
        return F.when(has_letter(text), prediction).otherwise(undetermined)


def _presample_by_language(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample about ``2 * max_rows`` rows per language by lowest hash, to avoid sorting all rows of a language."""
    labels = stored(labels, "labelled")
    counts = (
        labels.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_rows)
    )
    fraction = F.xxhash64("doc_id") / 2.0**64 + 0.5
    return (
        labels.join(F.broadcast(counts), "lang")
        .filter(fraction * F.col("count") <= 2 * max_rows)
        .drop("count")
    )


def _extract_packed_flags(
    sample: DataFrame, n_texts: int, kernel: SpectrumKernel
) -> np.ndarray:
    """Return bit-packed presence flags for the sample's first ``n_texts``. Their size is independent of text length."""

    def pack_flags(texts: list[bytes]) -> dict:
        return {
            "bits": [
                row.tobytes() for row in np.packbits(kernel.presence(texts), axis=1)
            ]
        }

    bits = make_text_udf(pack_flags, "bits binary", MATMUL_BATCH_SIZE)("text")["bits"]
    landmark_ids = F.broadcast(
        sample.orderBy("turn", "lang").limit(n_texts).select("doc_id")
    )
    rows = sorted(sample.join(landmark_ids, "doc_id").select(bits).collect())
    return np.stack([np.frombuffer(row[0], np.uint8) for row in rows])


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep the documents whose language the model identifies with a score of at least ``min_score``."""
    prediction = model.predict(F.col("text"))
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )
