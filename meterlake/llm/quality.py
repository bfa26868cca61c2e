"""Score document quality with weighted k-nearest neighbours in a latent semantic space.

A text's terms are its words, word shapes and the punctuation between words; a consecutive duplicate word counts only as
a repeat term. The space is spanned by the leading singular vectors of the labelled documents' TF-IDF matrix, computed
in a few passes of subspace iteration (Halko et al., 2011). Neighbour search is brute force over all labelled vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.arrays import run_start_mask
from meterlake.llm.batches import iter_document_chunks, make_text_udf
from meterlake.llm.training import (
    load_arrays,
    save_arrays,
    sum_over_batches,
    materialize_sample_texts,
)
from meterlake.llm.words import WordSpans, hash_ranges

NUM_TERMS = 2**13
MAX_SHAPE_LENGTH = 15
# The first columns count word shapes and repeats; words and punctuation are hashed into the remaining columns.
REPEAT_TERM = 4 * (MAX_SHAPE_LENGTH + 1)
SUBSPACE_ITERATIONS = 3
MATMUL_BATCH_SIZE = 128


def count_terms(texts: list[bytes]) -> np.ndarray:
    """Return ``NUM_TERMS`` counts per text. A word's shape encodes its length and its first and last letter case."""
    spans = WordSpans(texts)
    words = spans.words()
    doc_indices = words.owners
    is_upper = np.frombuffer(spans.raw, np.uint8) != np.frombuffer(
        spans.folded, np.uint8
    )
    word_lengths = np.minimum(spans.ends - spans.starts, MAX_SHAPE_LENGTH)
    shapes = 4 * word_lengths + 2 * is_upper[spans.starts] + is_upper[spans.ends - 1]
    separator_hashes = hash_ranges(spans.raw, spans.ends[:-1], spans.starts[1:])
    is_first_word = run_start_mask(doc_indices)
    is_run_start = is_first_word | run_start_mask(words.hashes)

    def to_term_indices(hashes: np.ndarray) -> np.ndarray:
        return (hashes % (NUM_TERMS - REPEAT_TERM - 1)).view(np.int64) + REPEAT_TERM + 1

    row_offsets = doc_indices * NUM_TERMS
    flat_indices = [
        row_offsets + np.where(is_run_start, shapes, REPEAT_TERM),
        (row_offsets + to_term_indices(words.hashes))[is_run_start],
        (row_offsets[1:] + to_term_indices(separator_hashes))[
            (is_run_start & ~is_first_word)[1:]
        ],
    ]
    return np.bincount(
        np.concatenate(flat_indices), minlength=len(texts) * NUM_TERMS
    ).reshape(len(texts), NUM_TERMS)


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.sqrt(np.einsum("ij,ij->i", rows, rows)), 1e-12)[:, None]


@dataclass(frozen=True)
class LatentSpace:
    """Per-term inverse document frequencies and an orthonormal ``basis`` with one row per term."""

    idf: np.ndarray
    basis: np.ndarray

    def tf_idf(self, texts: list[bytes]) -> np.ndarray:
        return _l2_normalize(np.sqrt(count_terms(texts), dtype=np.float32) * self.idf)

    def embed(self, texts: list[bytes]) -> np.ndarray:
        """Return a unit-length embedding for each text, or a zero vector if it has no words."""
        return _l2_normalize(self.tf_idf(texts) @ self.basis)

    def stretched(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Yield each document chunk's contribution to the product of the term Gram matrix and the basis."""
        for _, texts in iter_document_chunks(batches, MATMUL_BATCH_SIZE):
            weights = self.tf_idf(texts)
            yield weights.T @ (weights @ self.basis)


def fit_latent_space(sample: DataFrame, dimensions: int) -> LatentSpace:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        for _, texts in iter_document_chunks(batches, MATMUL_BATCH_SIZE):
            yield np.count_nonzero(count_terms(texts), axis=0)

    idf = 1 + np.log(
        (1 + sample.count())
        / (1 + sum_over_batches(sample, (NUM_TERMS,), count_doc_frequencies)),
        dtype=np.float32,
    )
    space = LatentSpace(
        idf,
        np.random.default_rng(0).standard_normal((NUM_TERMS, dimensions), np.float32),
    )
    for _ in range(SUBSPACE_ITERATIONS):
        gram_product = sum_over_batches(sample, space.basis.shape, space.stretched)
        space = LatentSpace(idf, np.linalg.qr(gram_product).Q.astype(np.float32))
    return space


def predict_weighted_knn(
    similarities: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    """Return the cosine-weighted mean label of each row's nearest neighbours, including all ties at the cutoff."""
    if not len(labels):
        return np.zeros(len(similarities))
    cutoff_idx = max(len(labels) - neighbours, 0)
    min_similarity = np.maximum(
        np.partition(similarities, cutoff_idx, axis=1)[:, [cutoff_idx]],
        np.finfo(similarities.dtype).tiny,
    )
    row_idx, neighbour_idx = np.divmod(
        np.flatnonzero(similarities >= min_similarity), len(labels)
    )
    weights = similarities[row_idx, neighbour_idx]
    weighted_sums, total_weights = (
        np.bincount(row_idx, values, len(similarities))
        for values in (weights * labels[neighbour_idx], weights)
    )
    return weighted_sums / np.maximum(total_weights, 1e-12)


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model consisting of a latent space and the broadcast embeddings and labels of the training examples."""

    space: LatentSpace
    examples: Broadcast

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 8192,
        dimensions: int = 48,
    ) -> QualityModel:
        """Fit the model on at most ``max_examples`` documents that have a ``quality`` of 0 or 1 in ``labels``.

        Examples are sampled by a hash of ``doc_id``. ``max_examples`` and ``dimensions`` bound the broadcast size. Null
        labels and labels with no matching document are ignored. Multiple labels for a document are averaged.
        """
        doc_labels = (
            labels.select("doc_id", "quality")
            .dropna()
            .join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        doc_labels = doc_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
        sample = materialize_sample_texts(
            doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples), docs
        )
        space = fit_latent_space(sample, dimensions)

        def embed_chunk(texts: list[bytes]) -> dict:
            return {"vector": [embedding.tobytes() for embedding in space.embed(texts)]}

        vector = make_text_udf(embed_chunk, "vector binary", MATMUL_BATCH_SIZE)("text")[
            "vector"
        ]
        rows = sample.select(vector.alias("vector"), "label").collect()
        vectors = np.frombuffer(
            b"".join(row.vector for row in rows), np.float32
        ).reshape(-1, dimensions)
        return cls(
            space,
            docs.sparkSession.sparkContext.broadcast(
                (vectors, np.array([row.label for row in rows]))
            ),
        )

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the latent space and labelled vectors to a new directory. The training texts are no longer needed."""
        vectors, labels = self.examples.value
        save_arrays(
            spark,
            location,
            idf=self.space.idf,
            basis=self.space.basis,
            vectors=vectors,
            labels=labels,
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> QualityModel:
        idf, basis, vectors, labels = load_arrays(
            spark, location, "idf", "basis", "vectors", "labels"
        )
        return cls(
            LatentSpace(idf, basis), spark.sparkContext.broadcast((vectors, labels))
        )

    def score(self, text: Column, neighbours: int = 9) -> Column:
        """Return a quality score from 0 to 1: the weighted fraction of the nearest examples labelled 1.

        The score is 0 if the text is null or has no words, or if the model has no examples. Long texts are
        not truncated.
        """
        space, examples = self.space, self.examples

        def score_chunk(texts: list[bytes]) -> dict:
            vectors, labels = examples.value
            return {
                "score": predict_weighted_knn(
                    space.embed(texts) @ vectors.T, labels, neighbours
                ).round(4)
            }

        return make_text_udf(score_chunk, "score double", MATMUL_BATCH_SIZE)(text)[
            "score"
        ]
