"""Command-line interface for running a corpus operator on Parquet tables and writing to a new directory.

A job's parameters become its CLI options. A ``DataFrame`` is passed as the path of a Parquet table, and a model as
the directory written by its ``fit-`` job. Filtering jobs preserve all columns, so they can be chained.
"""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm import line_dedup, packing, simhash, warc
from meterlake.llm.decontamination import drop_contaminated
from meterlake.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from meterlake.llm.language import LanguageModel
from meterlake.llm.licenses import scan_licenses
from meterlake.llm.quality import QualityModel
from meterlake.llm.url_filter import ALLOW, BLOCK, Rule, UrlModel, classify_urls
from meterlake.llm.warc_rewrite import deduplicate_archives
from meterlake.session import build_session

MODELS = (LanguageModel, QualityModel, UrlModel)


def fit_languages(spark: SparkSession, docs: DataFrame, output: str) -> None:
    """Train a language identification model on documents with doc_id, text and lang."""
    LanguageModel.fit(docs).save(spark, output)


def tag_languages(docs: DataFrame, model: LanguageModel, output: str) -> None:
    """Add each document's lang_pred and lang_score."""
    prediction = model.predict(F.col("text"))
    docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "lang_score": prediction["score"]}
    ).write.parquet(output)


def fit_quality(
    spark: SparkSession, docs: DataFrame, labels: DataFrame, output: str
) -> None:
    """Train a document quality model on labels with doc_id and a quality of 0 or 1."""
    QualityModel.fit(docs, labels).save(spark, output)


def filter_quality(
    docs: DataFrame, model: QualityModel, output: str, min_score: float = 0.7
) -> None:
    """Keep documents that meet the minimum quality score."""
    docs.filter(model.score(F.col("text")) >= min_score).write.parquet(output)


def fit_urls(spark: SparkSession, labelled: DataFrame, output: str) -> None:
    """Train a URL classifier on a table with url and verdict (allow or block) columns."""
    UrlModel.fit(labelled).save(spark, output)


def tag_urls(
    pages: DataFrame, model: UrlModel, output: str, allow: tuple = (), block: tuple = ()
) -> None:
    """Add each url's verdict: that of the longest fitting rule, written like example.org/es/, or else the model's."""
    parsed = [
        (verdict, spec.partition("/"))
        for verdict, specs in ((ALLOW, allow), (BLOCK, block))
        for spec in specs
    ]
    rules = [
        Rule(verdict, host.lower(), f"/{path}") for verdict, (host, _, path) in parsed
    ]
    classify_urls(pages, rules, model).write.parquet(output)


def find_licenses(docs: DataFrame, output: str) -> None:
    """List the licence notices in each document."""
    scan_licenses(docs).write.parquet(output)


def dedup_lines(docs: DataFrame, output: str, threshold: float = 0.8) -> None:
    """Remove lines that are near-duplicates of an earlier line."""
    line_dedup.dedup_lines(docs, threshold).write.parquet(output)


def dedup_documents(
    docs: DataFrame, output: str, threshold: float = JaccardJoin.threshold
) -> None:
    """Keep the first document in each near-duplicate cluster."""
    drop_near_duplicates(docs, JaccardJoin.for_threshold(threshold)).write.parquet(
        output
    )


def fingerprint(
    spark: SparkSession, docs: DataFrame, output: str, radius: int = 3
) -> None:
    """Write each document's SimHash to fingerprints, and matches within the Hamming radius to neighbours."""
    simhash.fingerprints(docs).write.parquet(f"{output}/fingerprints")
    fingerprints_df = spark.read.parquet(f"{output}/fingerprints")
    simhash.find_similar_fingerprints(fingerprints_df, radius).write.parquet(
        f"{output}/neighbours"
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, output: str, window: int = 10
) -> None:
    """Drop documents that share a window of consecutive words (an n-gram) with a benchmark item."""
    drop_contaminated(docs, benchmark, window).write.parquet(output)


def pack(
    docs: DataFrame,
    vocabulary: str,
    output: str,
    max_length: int = 2048,
    buckets: int = 16,
    batch_tokens: int = 65_536,
) -> None:
    """Tokenize documents with a .tiktoken vocabulary, and batch sequences of similar length."""
    packing.pack(docs, vocabulary, max_length, buckets, batch_tokens).write.parquet(
        output
    )


def archive(pages: DataFrame, output: str, min_payload_bytes: int = 0) -> None:
    """Write pages with page_id, url and html to web archives, deduplicating payloads."""
    warc.write_archives(pages, output, min_payload_bytes)


def dedup_archives(
    spark: SparkSession, archives: str, output: str, min_payload_bytes: int = 0
) -> None:
    """Rewrite a directory of web archives, deduplicating payloads."""
    deduplicate_archives(spark, archives, output, min_payload_bytes)


JOBS = (
    fit_languages,
    tag_languages,
    fit_quality,
    filter_quality,
    fit_urls,
    tag_urls,
    find_licenses,
    dedup_lines,
    dedup_documents,
    fingerprint,
    decontaminate,
    pack,
    archive,
    dedup_archives,
)


def _option(parameter: inspect.Parameter) -> dict:
    if parameter.default is parameter.empty:
        return {"required": True}
    if parameter.annotation is tuple:
        return {"nargs": "*", "default": ()}
    return {
        "type": parameter.annotation,
        "default": parameter.default,
        "help": "default: %(default)s",
    }


def build_parser() -> ArgumentParser:
    """Build a parser with one subcommand per ``JOBS`` entry, using the job's docstring as help text."""
    parser = ArgumentParser(
        prog="meterlake.llm",
        description="Spark jobs that prepare a text corpus for training.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name, parameter in inspect.signature(job).parameters.items():
            if parameter.annotation is not SparkSession:
                subparser.add_argument(
                    f"--{name.replace('_', '-')}", **_option(parameter)
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, reusing the active Spark session if there is one."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()

    def resolve_argument(parameter: inspect.Parameter):
        if parameter.annotation is SparkSession:
            return spark
        value = getattr(args, parameter.name)
        if parameter.annotation is DataFrame:
            return spark.read.parquet(value)
        return (
            parameter.annotation.load(spark, value)
            if parameter.annotation in MODELS
            else value
        )

    args.job(*map(resolve_argument, inspect.signature(args.job).parameters.values()))
