"""Queries that apply post-dump revisions to the records and index, and report on the changes."""

from pyspark.sql import DataFrame, SparkSession

from factatlas.operators import revisions
from factatlas.operators.indexing import postings_with_df
from factatlas.operators.records import group_by_title
from factatlas.plans import updates
from factatlas.queries import inputs
from factatlas.schemas import FACTS
from factatlas.sources.index_files import read_index
from factatlas.sources.record_files import read_records, write_records
from factatlas.sources.tables import read_table
from factatlas.sources.workspace import materialize, new_scratch_path


def _write_merged_records(spark: SparkSession, tables: str, with_index: bool) -> str:
    path = new_scratch_path(spark, "current-records")
    updates.save_records(inputs.load_dump_records(spark, tables), path, with_index)
    updates.merge_revisions(read_table(spark, tables, "page_revisions"), path)
    return path


def merge_revisions_into_records(spark: SparkSession, tables: str) -> DataFrame:
    """Merge all page edits, moves, creations and deletions into the saved dump records."""
    records = updates.read_current_records(
        spark, _write_merged_records(spark, tables, with_index=False)
    )
    return inputs.stringify_array_column(
        records.select("page_id", "title", "revision_id", *FACTS)
    )


def update_index_from_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Reindex only the affected documents in the saved dump index and return all postings."""
    index = read_index(spark, _write_merged_records(spark, tables, with_index=True))
    return postings_with_df(index).select("field", "term", "doc_id", "tf", "dl", "df")


def group_revision_records_by_title(spark: SparkSession, tables: str) -> DataFrame:
    """Write the records of all revisions grouped by title and return a summary per title."""
    records = materialize(
        revisions.extract_revision_records(inputs.revisions(spark, tables))
    )
    path = new_scratch_path(spark, "history")
    write_records(group_by_title(records, revisions.EDIT_ORDER), path)
    return revisions.summarize_titles(read_records(spark, path, schema=records.schema))


def fact_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return every historical value of each country fact with its validity period."""
    return revisions.compute_fact_periods(inputs.revisions(spark, tables))


def diff_records_since_dump(spark: SparkSession, tables: str) -> DataFrame:
    """Report the countries added or removed and the facts changed since the dump."""
    changes = read_table(spark, tables, "page_revisions")
    return revisions.diff_records(inputs.load_dump_records(spark, tables), changes)
