"""Synthetic corpus generators and reference implementations for testing the corpus operators."""

import random
import re
from collections.abc import Sequence
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.comparison import assert_same_table
from tests.helpers import make_arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
# Intermediate column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMN_NAMES = "count row kept new bucket slice hash weight key_0 score label turn hit_id class_id digest a.b".split()
TEXTS_WITHOUT_WORDS = [None, "", " \n\n", "?! --"]

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate text with Zipf-like word frequencies, including long and non-ASCII words."""
    ranks = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(f"{('w', 'Wé', 'averylongstem')[rank % 3]}{rank}" for rank in ranks)


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply random word substitutions, deletions and insertions to the text."""
    tokens = text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(tokens) + 1)
        tokens[position : position + rng.randrange(2)] = [
            f"new{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return " ".join(tokens)


def documents(
    spark: SparkSession, rows: Sequence[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a three-partition DataFrame with extra columns that collide with the operators' intermediate columns."""
    return (
        make_df(spark, rows, schema)
        .repartition(3)
        .select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))
    )


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), StructType.fromDDL(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        assert_same_table(actual_df.toArrow(), conn.sql(sql).to_arrow_table())
