"""Predefined queries that run the corpus operators on a directory of Parquet tables.

They read ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text) and ``pages``
(page_id, url, html). Each query takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm import warc
from meterlake.llm.decontamination import find_contaminated_spans
from meterlake.llm.frames import read_table
from meterlake.llm.jaccard_join import near_duplicate_classes
from meterlake.llm.language import LanguageModel
from meterlake.llm.licenses import scan_licenses
from meterlake.llm.line_dedup import dedup_lines
from meterlake.llm.packing import pack
from meterlake.llm.quality import QualityModel
from meterlake.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    UrlModel,
    apply_rules,
    classify_urls,
)
from meterlake.sources.workspace import create_scratch_folder

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
GOOD_QUALITY = 0.7


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def _concat_sorted_distinct(values: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(values)), ",")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines from each document and report the removed line numbers."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, 5)
    prediction = LanguageModel.fit(docs.filter(~is_held_out)).predict(F.col("text"))
    predictions = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("prediction")
    )
    return predictions.select("doc_id", "held_out", "prediction.*")


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into token sequences, each with its length bucket and batch position."""
    return pack(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and its number of similar documents."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses. The base columns cover only the phrases that require an exact match."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match["exact"])
    ).select(
        "doc_id",
        "n_words",
        F.array_size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        _concat_sorted_distinct(F.col("base.label")).alias("base_labels"),
        _concat_sorted_distinct(F.col("matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to deduplicated WARC archives, then read them back and return each page's record metadata."""
    folder = f"{create_scratch_folder(spark, 'warc')}/archives"
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    records = warc.resolve_revisits(warc.read_archives(spark, folder, payloads=False))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked. URLs that match a rule serve as the model's labeled training data."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(
        pages, URL_RULES, UrlModel.fit(apply_rules(pages, URL_RULES))
    ).drop("url")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words that overlap the benchmark, and a digest of the matched item IDs."""
    doc_spans = find_contaminated_spans(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = F.array_distinct(
        F.array_compact(F.col("spans.item_id").cast("array<string>"))
    )
    return doc_spans.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.array_size(item_ids).cast("long").alias("n_items"),
        F.sha2(_concat_sorted_distinct(item_ids), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 25% of the labels from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, 4)
    model = QualityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored = docs.select(
        "doc_id",
        is_held_out.alias("held_out"),
        model.score(F.col("text")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))
