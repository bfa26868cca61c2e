"""Classify URLs with allow and block rules, falling back to logistic regression when no rule matches.

The model's features are the hashed character n-grams of a URL's host and path. Features, gradients and scores are
all Spark expressions; no Python runs on the executors.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.frames import ascii_lower, bind_once, stored

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
GRAM_SIZES = (3, 4, 5)
INTERCEPT = 0


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if missing."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), HOST_AND_PATH, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), HOST_AND_PATH, 2)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def apply_rules(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add or replace ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (null if no match).

    Block rules take precedence among rules of equal length.
    """
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )

    def get_matched_attr(attribute: str) -> Column:
        cases = (
            F.when(rule.fits(F.col("host"), F.col("path")), getattr(rule, attribute))
            for rule in sorted_rules
        )
        return F.coalesce(*cases, F.lit(None).cast("string"))

    parsed_urls = urls.withColumns(
        {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
    )
    return parsed_urls.withColumns(
        {"rule": get_matched_attr("name"), "verdict": get_matched_attr("verdict")}
    )


def extract_url_features(url: Column, num_features: int) -> Column:
    """Return a URL's distinct feature indices in ``[0, num_features)``, always including the intercept."""

    def hash_ngrams(component: str, text: Column) -> Column:
        padded = F.concat(F.lit("^"), text, F.lit("$"))
        ngrams = F.concat(
            *(
                F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))"))
                for n in GRAM_SIZES
            )
        )
        return F.transform(
            ngrams,
            lambda ngram: 1
            + F.pmod(F.hash(F.lit(component), ngram), F.lit(num_features - 1)),
        )

    host_features = hash_ngrams("host", extract_host(url))
    path_features = hash_ngrams("path", extract_path(url))
    return F.array_distinct(
        F.concat(F.array(F.lit(INTERCEPT)), host_features, path_features)
    )


def _to_array_literal(weights: Sequence[float]) -> Column:
    return F.from_json(F.lit(json.dumps(weights)), "array<double>")


def _predict_probability(features: Column, weights: Sequence[float]) -> Column:
    """Return the sigmoid of the dot product of the weights and the L2-normalized feature vector."""
    weight_array = _to_array_literal(weights)
    weight_sum = F.aggregate(
        features, F.lit(0.0), lambda acc, feature: acc + weight_array[feature]
    )
    return 1 / (1 + F.exp(-weight_sum / F.sqrt(F.array_size(features))))


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression URL classifier with one weight per hashed feature."""

    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        labeled_urls: DataFrame,
        max_rows: int = 2000,
        features: int = 2**13,
        steps: int = 40,
        penalty: float = 1e-5,
    ) -> UrlModel:
        """Minimize the L2-regularized log loss on at most ``max_rows`` distinct ``url`` and ``verdict`` pairs.

        Rows with nulls are dropped and the rest are sampled by hash. Each step of Nesterov accelerated gradient
        descent runs one aggregation. If there are no training rows, all weights are 0.
        """
        sample = labeled_urls.select("url", "verdict").dropna().distinct()
        sample = sample.orderBy(F.xxhash64("url", "verdict")).limit(max_rows)
        label = (F.col("verdict") == BLOCK).cast("double")
        examples = sample.select(
            extract_url_features(F.col("url"), features).alias("features"),
            label.alias("blocked"),
        )
        examples = stored(examples, "url-examples").coalesce(1)
        num_rows = examples.count()

        # With unit vectors the loss has a curvature of at most 1/4, so this learning rate is stable for any labels.
        learning_rate = 1 / (0.25 + penalty)
        weights = lookahead = [0.0] * features
        for step in range(steps if num_rows else 0):
            error = _predict_probability(F.col("features"), lookahead) - F.col(
                "blocked"
            )
            row_gradients = examples.select(
                "features",
                (error / F.sqrt(F.array_size("features")) / num_rows).alias("slope"),
            )
            row_gradients = row_gradients.select(
                F.explode("features").alias("feature"), "slope"
            )
            gradient = dict(row_gradients.groupBy("feature").sum("slope").collect())
            new_weights = [
                w - learning_rate * (gradient.get(i, 0.0) + penalty * w)
                for i, w in enumerate(lookahead)
            ]
            lookahead = [
                new + step / (step + 3) * (new - old)
                for new, old in zip(new_weights, weights)
            ]
            weights = new_weights
        return cls(tuple(weights))

    def save(self, spark: SparkSession, location: str) -> None:
        """Write the weights to a new folder as a single-row Parquet table."""
        spark.range(1).select(
            _to_array_literal(self.weights).alias("url_weights")
        ).write.parquet(location)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> UrlModel:
        return cls(tuple(spark.read.parquet(location).select("url_weights").first()[0]))

    def block_probability(self, url: Column) -> Column:
        return bind_once(
            extract_url_features(url, len(self.weights)),
            lambda features: _predict_probability(features, self.weights),
        )


def classify_urls(
    urls: DataFrame, rules: Sequence[Rule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Run :func:`apply_rules`, add ``block_probability``, and block unmatched URLs that score above ``threshold``.

    All rows and other columns are preserved. A null ``url``, or one without ``://``, is classified with an empty
    host and path. URLs are never truncated. An untrained model allows all unmatched URLs at the default threshold.
    """
    scored = apply_rules(urls, rules).withColumn(
        "block_probability", model.block_probability(F.col("url"))
    )
    predicted_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return scored.withColumn("verdict", F.coalesce("verdict", predicted_verdict))
