"""Deduplicate and group records by title. Titles are not unique and can be heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factatlas.functions.text import positive_finite_or_null
from factatlas.schemas import GROUP_COLUMNS, NUMERIC_FACTS
from factatlas.skew.topk import first_per_group
from factatlas.skew.windows import OrderedGroups


def first_per_title(records: DataFrame) -> DataFrame:
    """Keep the record with the lowest ``page_id`` per exact title, which is the one indexed."""
    return first_per_group(records, "title", ["page_id"])


def select_numeric_facts(records: DataFrame, *other_facts: str) -> DataFrame:
    """Select ``doc_id``, ``title`` and the finite, positive facts of each title's first record."""
    return (
        first_per_title(
            records.select("page_id", "title", *NUMERIC_FACTS, *other_facts)
        )
        .withColumnRenamed("page_id", "doc_id")
        .withColumns({fact: positive_finite_or_null(fact) for fact in NUMERIC_FACTS})
    )


def group_by_title(
    records: DataFrame, order_by: Sequence[str] = ("page_id",)
) -> DataFrame:
    """Add a 1-based ``record_no`` within each title, and the title's ``record_count``.

    Groups are never collected into arrays, so they can be any size. The input is read more than
    once, so materialize it first if it is expensive to compute.
    """
    return (
        OrderedGroups.of(records, ["title"], order_by)
        .with_row_number("record_no", size="record_count")
        .result()
        .select(*GROUP_COLUMNS, *records.drop("title").columns)
    )


def title_entries(numbered_records: DataFrame) -> DataFrame:
    """Return each title's first record and ``record_count`` from ``group_by_title``."""
    return numbered_records.where(F.col("record_no") == 1).drop("record_no")
