"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factatlas.sources.workspace import materialize

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "bands block bucket component content count digest index kept name n_tokens offset part pool "
    "position rank route shard size slot spans stream tile toxic toxicity verdict weight word a.b"
).split()


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and extra columns, backed by multiple files."""
    return materialize(
        spark.createDataFrame(list(rows), f"doc_id BIGINT, text STRING{extra_schema}")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a dummy column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMN_NAMES})


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random words that are unlikely to repeat."""
    return [
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate a text of space-separated random words."""
    return " ".join(generate_words(rng, num_words))


def read_sample_rows(directory: Path, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples, without Spark."""
    table = pq.read_table(directory / f"{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))
