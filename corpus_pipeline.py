"""Five-stage pipeline that turns raw documents into batches of training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
directory of Parquet tables. Every stage but the last preserves the ``documents`` schema. See the operators'
docstrings for how nulls and duplicate rows are handled.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.decontamination import drop_contaminated
from meterlake.llm.frames import read_table, materialize_with_cleanup
from meterlake.llm.jaccard_join import drop_near_duplicates
from meterlake.llm.language import LanguageModel, filter_by_language_score
from meterlake.llm.line_dedup import dedup_lines
from meterlake.llm.packing import pack
from meterlake.llm.words import WORD_PATTERN


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as a corpus language. Null texts and texts without letters are dropped."""
    return filter_by_language_score(docs, LanguageModel.fit(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines and recompute ``n_chars``. Drop documents that lose all their words."""
    metadata = F.struct("*").withField("text", F.lit(""))
    deduped_df = dedup_lines(docs.select("doc_id", "text", metadata.alias("document")))
    filtered_df = deduped_df.filter(
        (F.array_size("removed_lines") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    document = (
        F.col("document")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("long"))
    )
    return filtered_df.select(document.alias("document")).select("document.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Documents without words are always kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into sequences and assign each sequence a length bucket and a batch position."""
    return pack(docs)


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_with_cleanup(
            spark, name, partial(stage, spark, docs, sf_dir)
        )
    return docs
