"""Detect licence notices using a positional inverted index of their rarest words.

A first pass computes the document frequency of each template word. Only the words with the highest inverse document
frequency (IDF) in each template, its anchors, are indexed with their positions. Each anchor found in a document votes
for a template start offset. Offsets with enough votes are then checked for the template's required key phrases.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.arrays import SortedHashIndex, expand_segments
from meterlake.llm.batches import iter_document_chunks, make_text_udf
from meterlake.llm.frames import select_id_and_text
from meterlake.llm.license_templates import NOTICES, PHRASES, LicenseTemplate
from meterlake.llm.words import Tokens, hash_words

# Number of indexed words per template, and the tolerance for words inserted or deleted between them.
ANCHORS_PER_TEMPLATE = 4
MAX_POSITION_DRIFT = 3


def _hash_text_words(text: str) -> np.ndarray:
    return hash_words([text.encode()]).hashes


@dataclass(frozen=True)
class IndexedTemplate:
    """A template's word hashes, normalized IDF weights and key phrases."""

    label: str
    words: np.ndarray
    weights: np.ndarray
    key_phrases: list[bytes]

    @property
    def is_exact(self) -> bool:
        return not self.key_phrases

    @property
    def anchors(self) -> np.ndarray:
        return np.argsort(-self.weights, kind="stable")[:ANCHORS_PER_TEMPLATE]

    def agreed_starts(self, votes: np.ndarray) -> np.ndarray:
        """Return start offsets voted for by all anchors (exact templates) or by half within the drift limit (fuzzy)."""
        max_drift, min_votes = (
            (0, len(self.anchors))
            if self.is_exact
            else (MAX_POSITION_DRIFT, (len(self.anchors) + 1) // 2)
        )
        votes = np.sort(votes)
        return np.unique(
            votes[
                np.searchsorted(votes, votes + max_drift, "right")
                - np.arange(len(votes))
                >= min_votes
            ]
        )

    def score(self, doc_words: np.ndarray, start: int) -> float:
        """Return the fraction of the template's IDF matched at ``start``, or 0 if a required phrase is missing."""
        if self.is_exact:
            return float(
                start >= 0
                and np.array_equal(
                    doc_words[start : start + len(self.words)], self.words
                )
            )
        passage = doc_words[
            max(start - MAX_POSITION_DRIFT, 0) : start
            + len(self.words)
            + 2 * MAX_POSITION_DRIFT
        ]
        if not all(phrase in passage.tobytes() for phrase in self.key_phrases):
            return 0.0
        return round(
            float(self.weights @ np.equal.outer(self.words, passage).any(axis=1)), 4
        )


class LicenseIndex:
    """Inverted index with a (word, template, position) posting for each template anchor."""

    def __init__(self, templates: Sequence[LicenseTemplate], docs: DataFrame):
        template_words = [_hash_text_words(template.text) for template in templates]
        if not template_words or not all(map(len, template_words)):
            raise ValueError("There must be templates, and each must have words")
        vocabulary = np.unique(np.concatenate(template_words))
        idf = _compute_idf(SortedHashIndex(vocabulary), docs)
        self.templates = []
        for template, words in zip(templates, template_words):
            weights = idf[np.searchsorted(vocabulary, words)]
            phrases = [
                _hash_text_words(phrase).tobytes() for phrase in template.key_phrases
            ]
            self.templates.append(
                IndexedTemplate(template.label, words, weights / weights.sum(), phrases)
            )
        postings = sorted(
            (template.words[position], template_id, position)
            for template_id, template in enumerate(self.templates)
            for position in template.anchors
        )
        words, self._template, self._position = map(np.array, zip(*postings))
        self._words = SortedHashIndex(words)

    def matches(self, docs: Tokens, min_score: float) -> list[list[dict]]:
        """Return the matches for each document. Matches of the same fuzzy template do not overlap."""
        word_positions, posting_starts, posting_counts = self._words.find(docs.hashes)
        hit_idx, posting_offsets = expand_segments(posting_counts)
        posting_idx = posting_starts[hit_idx] + posting_offsets
        doc_indices = docs.owners_of(word_positions)[hit_idx]
        # Each vote packs a document index and a start offset, which is negative if the text begins mid-notice.
        votes = (
            (doc_indices << 33)
            + 2**32
            + word_positions[hit_idx]
            - docs.bounds[doc_indices]
            - self._position[posting_idx]
        )
        template_ids = self._template[posting_idx]

        matches_by_doc = [[] for _ in docs.sizes]
        for template_id in np.unique(template_ids):
            template = self.templates[template_id]
            next_allowed = 0
            for candidate in template.agreed_starts(
                votes[template_ids == template_id]
            ).tolist():
                doc_idx = candidate >> 33
                start = candidate % 2**33 - 2**32
                if (
                    candidate >= next_allowed
                    and (score := template.score(docs.of_text(doc_idx), start))
                    >= min_score
                ):
                    match = {
                        "start": max(start, 0),
                        "label": template.label,
                        "exact": template.is_exact,
                    }
                    matches_by_doc[doc_idx].append(match | {"score": score})
                    next_allowed = (
                        0 if template.is_exact else candidate + len(template.words)
                    )
        return matches_by_doc


def _compute_idf(vocabulary: SortedHashIndex, docs: DataFrame) -> np.ndarray:
    vocab_size = len(vocabulary.keys)

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for _, texts in iter_document_chunks(batches):
            words = hash_words(texts)
            positions, word_ids, _ = vocabulary.find(words.hashes)
            counts += np.bincount(
                np.unique(words.owners_of(positions) * vocab_size + word_ids)
                % vocab_size,
                minlength=vocab_size,
            )
        yield pa.record_batch({"word": np.arange(vocab_size), "docs": counts})

    doc_frequencies = np.zeros(vocab_size)
    partial_counts = docs.select("text").mapInArrow(
        count_doc_frequencies, "word long, docs long"
    )
    for word_id, doc_count in partial_counts.groupBy("word").sum("docs").collect():
        doc_frequencies[word_id] = doc_count
    return 1 + np.log((1 + docs.count()) / (1 + doc_frequencies))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = PHRASES + NOTICES,
    min_score: float = 0.6,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the licence ``matches``, sorted by position, for each row of ``docs``.

    Each match has a zero-based word offset ``start``, a ``label``, an ``exact`` template flag, and a ``score``: the
    fraction of the template's IDF found in the passage, at least ``min_score``. Every occurrence of an exact template
    is found, regardless of position or text length. Null and empty texts have no words and no matches. Duplicate rows
    and rows with a null ``doc_id`` are scanned normally. Anchor selection breaks IDF ties by position in the template.
    """
    if not 0 < min_score <= 1:
        raise ValueError(
            f"The least score must be above 0 and at most 1, not {min_score}"
        )
    texts = select_id_and_text(docs)
    index = LicenseIndex(templates, texts)

    def scan_chunk(chunk: list[bytes]) -> dict:
        words = hash_words(chunk)
        return {"n_words": words.sizes, "matches": index.matches(words, min_score)}

    schema = "n_words long, matches array<struct<start: long, label: string, exact: boolean, score: double>>"
    scanned = texts.select(
        "doc_id", make_text_udf(scan_chunk, schema)("text").alias("scan")
    )
    return scanned.select(
        "doc_id", "scan.n_words", F.array_sort("scan.matches").alias("matches")
    )
