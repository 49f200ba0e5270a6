"""Page revision histories. Revisions are ordered by event time, never by arrival time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factatlas.functions.text import rendered
from factatlas.operators.articles import matches_profile, filter_by_profile
from factatlas.operators.extraction import extract_records
from factatlas.schemas import FACTS
from factatlas.skew.topk import last_per_group
from factatlas.skew.windows import OrderedGroups
from factatlas.sources.workspace import materialize

EDIT_ORDER = ("edited_at", "revision_id")
COMPARED_FIELDS = ("title", *FACTS)


def revisions_to_pages(revisions: DataFrame) -> DataFrame:
    """Convert revisions to flat pages, setting ``wikitext`` to null for deletes."""
    text = F.when(F.col("change_kind") != "delete", F.col("wikitext"))
    return revisions.select("page_id", *EDIT_ORDER, "title", text.alias("wikitext"))


def get_latest_revisions(
    revisions: DataFrame, applied: DataFrame | None = None
) -> DataFrame:
    """Return each page's latest revision, unless ``applied`` has the same or a later one.

    ``applied`` has one row per page. A null revision there counts as older than any other.
    """
    latest = last_per_group(revisions_to_pages(revisions), "page_id", EDIT_ORDER)
    if applied is None:
        return latest
    edit_key = F.struct(*EDIT_ORDER)
    applied_edits = applied.select(
        F.col("page_id").alias("known_page"), edit_key.alias("known_edit")
    )
    is_superseded = (F.col("page_id") == F.col("known_page")) & (
        edit_key <= F.col("known_edit")
    )
    return latest.join(applied_edits, is_superseded, "left_anti")


def extract_page_states(pages: DataFrame) -> DataFrame:
    """Extract the facts of every flat page, flagging country articles with ``is_record``."""
    return extract_records(
        pages.withColumn("is_record", matches_profile()).withColumn(
            "wikitext", F.when(F.col("is_record"), F.col("wikitext"))
        )
    )


def extract_revision_records(revisions: DataFrame) -> DataFrame:
    """Extract one record per distinct revision that is a country article."""
    return extract_records(filter_by_profile(revisions_to_pages(revisions))).distinct()


def summarize_titles(records: DataFrame) -> DataFrame:
    """Summarize ``extract_revision_records`` by title: counts and first and last revision ids."""
    edit_key = F.struct(*EDIT_ORDER)
    return records.groupBy("title").agg(
        F.count("*").alias("record_count"),
        F.count_distinct("page_id").alias("page_count"),
        F.count_distinct(F.struct(*FACTS)).alias("distinct_records"),
        F.min(edit_key)["revision_id"].alias("first_revision_id"),
        F.max(edit_key)["revision_id"].alias("last_revision_id"),
    )


def _to_string_array(fields: Sequence[str]) -> Column:
    return F.array(*map(rendered, fields))


def _detect_fact_changes(revisions: DataFrame) -> DataFrame:
    """Return one row per revision and changed fact.

    ``place`` is the revision's row number within its page's history.
    """
    states = materialize(
        extract_page_states(revisions_to_pages(revisions))
        .select("page_id", *EDIT_ORDER, _to_string_array(FACTS).alias("facts"))
        .distinct()
    )
    current, previous = (
        F.coalesce(F.get(column, "slot"), F.lit("")) for column in ("facts", "earlier")
    )
    return (
        OrderedGroups.of(states, ["page_id"], EDIT_ORDER)
        .with_row_number("place", size="page_revisions")
        .with_previous(F.col("facts"), "earlier")
        .result()
        .select("*", F.posexplode(F.lit(list(FACTS))).alias("slot", "fact"))
        .where(current != previous)
        .select(
            "page_id",
            *EDIT_ORDER,
            "place",
            "page_revisions",
            "fact",
            current.alias("fact_value")
        )
    )


def compute_fact_periods(revisions: DataFrame) -> DataFrame:
    """Return one row per page, fact and validity period of an unchanged value (SCD Type 2).

    Long histories are split into slices, so heavily edited pages do not cause straggler tasks.
    """
    period_end = F.coalesce("next_change.place", F.col("page_revisions") + 1)
    return (
        OrderedGroups.of(
            materialize(_detect_fact_changes(revisions)), ["page_id", "fact"], ["place"]
        )
        .with_next(F.struct("place", "edited_at"), "next_change")
        .result()
        .where(F.col("fact_value") != "")
        .select(
            "page_id",
            "fact",
            "revision_id",
            "fact_value",
            F.col("edited_at").alias("valid_from"),
            F.col("next_change.edited_at").alias("valid_to"),
            (period_end - F.col("place")).alias("revisions"),
        )
    )


def diff_records(records: DataFrame, revisions: DataFrame) -> DataFrame:
    """Diff deduplicated records against the latest revisions, one row per page and changed field."""
    field_values = _to_string_array(COMPARED_FIELDS)
    page_change = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    return (
        extract_page_states(get_latest_revisions(revisions))
        .select("page_id", F.when(F.col("is_record"), field_values).alias("new"))
        .join(records.select("page_id", field_values.alias("old")), "page_id", "left")
        .select("*", F.posexplode(F.lit(list(COMPARED_FIELDS))).alias("slot", "field"))
        .select(
            "page_id",
            "field",
            page_change.alias("page_change"),
            F.get("old", "slot").alias("old_value"),
            F.get("new", "slot").alias("new_value"),
        )
        .where(~F.equal_null("old_value", "new_value"))
    )
