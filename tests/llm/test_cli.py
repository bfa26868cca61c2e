"""End-to-end CLI tests for the corpus jobs."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from meterlake.llm import cli, warc
from meterlake.llm.language import LanguageModel
from meterlake.llm.quality import QualityModel
from meterlake.llm.tokenizer import DEFAULT_VOCABULARY
from meterlake.llm.url_filter import UrlModel
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import write_tables


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a CLI job and returns its output directory, named after the job."""

    def run_job(job: str, **options) -> str:
        options["output"] = f"{tmp_path}/{job}"
        cli.main(
            [
                job,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ]
        )
        return options["output"]

    return run_job


def test_saved_models_tag_and_filter_documents(spark, run, small_data):
    docs_path, labels_path = (
        f"{small_data}/{table}.parquet" for table in ("documents", "labels")
    )
    language_model_path = run("fit-languages", docs=docs_path)
    quality_model_path = run("fit-quality", docs=docs_path, labels=labels_path)
    tagged_df = spark.read.parquet(
        run("tag-languages", docs=docs_path, model=language_model_path)
    )
    assert tagged_df.filter("lang_pred = lang").count() > 0.95 * tagged_df.count()
    filtered_df = spark.read.parquet(
        run("filter-quality", docs=docs_path, model=quality_model_path)
    )
    score = QualityModel.fit(tagged_df, spark.read.parquet(labels_path)).score(
        F.col("text")
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == collect_sorted_rows(
        tagged_df.filter(score >= 0.7), "doc_id"
    )
    assert 0 < filtered_df.count() < tagged_df.count()
    with pytest.raises(ValueError, match="no model of this kind"):
        LanguageModel.load(spark, quality_model_path)


def test_tags_urls_and_deduplicates_archived_pages(spark, run, tmp_path):
    rows = [
        (1, "http://a.test/es/1", "same"),
        (2, "http://www.a.test/en/", "same"),
        (3, "http://b.test/", "other"),
    ]
    pages_path = f"{write_tables(tmp_path, pages=rows)}/pages.parquet"
    model_path = f"{tmp_path}/model"
    UrlModel((0.1, 1 / 3)).save(spark, model_path)
    assert UrlModel.load(spark, model_path) == UrlModel((0.1, 1 / 3))
    tagged_df = spark.read.parquet(
        run(
            "tag-urls",
            pages=pages_path,
            model=model_path,
            allow="A.test",
            block="a.test/es/",
        )
    )
    expected = [(1, "a.test/es/", "block"), (2, "a.test/", "allow"), (3, None, "block")]
    assert collect_sorted_rows(tagged_df, "page_id", "rule", "verdict") == expected
    deduplicated_path = run(
        "dedup-archives",
        archives=run("archive", pages=pages_path, min_payload_bytes=100),
    )
    assert collect_sorted_rows(
        warc.read_archives(spark, deduplicated_path), "payload"
    ) == [(None,), (b"other",), (b"same",)]


def test_jobs_can_be_chained(spark, run, tmp_path):
    rows = [
        (1, "Released under the MIT license"),
        (2, "It asks: what is six times seven?"),
        (3, None),
    ]
    data_dir = write_tables(
        tmp_path, documents=rows, benchmark=[(1, "what is six times nine")]
    )
    clean_path = run(
        "decontaminate",
        docs=f"{data_dir}/documents.parquet",
        benchmark=f"{data_dir}/benchmark.parquet",
        window=4,
    )
    batches_path = run(
        "pack",
        docs=clean_path,
        vocabulary=Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY),
    )
    for output_path in (
        batches_path,
        run("find-licenses", docs=clean_path),
        f"{run('fingerprint', docs=clean_path)}/fingerprints",
    ):
        assert collect_sorted_rows(spark.read.parquet(output_path), "doc_id") == [
            (1,),
            (3,),
        ]
