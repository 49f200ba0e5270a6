"""Incremental updates of saved records and indexes from page revisions.

A store tracks the latest revision of every changed page, including deleted and non-country pages.
This prevents a late-arriving older revision from overwriting a newer one and makes applying a
revision idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factatlas.operators.articles import drop_incomplete
from factatlas.operators.documents import (
    DEFAULT_FIELD,
    article_documents,
    country_documents,
)
from factatlas.operators.revisions import (
    EDIT_ORDER,
    get_latest_revisions,
    extract_page_states,
)
from factatlas.schemas import FACTS
from factatlas.skew.joins import semi_join, prefilter_by_key_hash
from factatlas.sources.index_files import has_index, stage_document_changes, stage_index
from factatlas.sources.store import Store
from factatlas.sources.workspace import materialize, scratch_scope

STATE_COLUMNS = ["page_id", "revision_id", "edited_at", "title", *FACTS, "is_record"]


def save_records(records: DataFrame, path: str, with_index: bool = False) -> None:
    """Save an initial snapshot of one record per page, optionally indexed at the same path."""
    store = Store(records.sparkSession, path, fresh=True)
    initial_state_columns = {
        "revision_id": F.lit(None).cast("long"),
        "edited_at": F.lit(None).cast("timestamp"),
        "is_record": F.lit(True),
    }
    saved_records = store.replace(
        "records", records.withColumns(initial_state_columns).select(STATE_COLUMNS)
    )
    if with_index:
        stage_index(store, country_documents(saved_records))
    store.publish()


def _read_records(store: Store) -> DataFrame:
    return store.read("records").where(F.col("is_record")).drop("is_record")


def read_current_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the saved records with their source revision, which is null for unchanged pages."""
    return _read_records(Store(spark, path))


def _get_unapplied_revisions(
    store: Store, table: str, revisions: DataFrame
) -> DataFrame:
    """Return each page's latest revision if it is newer than the one in the store's table."""
    applied_revisions = (
        prefilter_by_key_hash(store.read(table), revisions, ["page_id"])
        if table in store
        else None
    )
    return get_latest_revisions(revisions, applied_revisions)


def _stage_document_updates(
    store: Store, previous_records: DataFrame, changes: DataFrame
) -> None:
    """Recompute and stage the documents for the old and new titles of every changed page."""
    old_titles = semi_join(previous_records, changes, ["page_id"]).select("title")
    new_titles = changes.where(F.col("is_record")).select("title")
    affected_titles = materialize(old_titles.union(new_titles).distinct())
    new_docs = materialize(
        country_documents(semi_join(_read_records(store), affected_titles, ["title"]))
    )
    stored_docs = semi_join(
        store.read("docs"), affected_titles.toDF("country_name"), ["country_name"]
    )
    old_docs = materialize(stored_docs.select(new_docs.columns))
    # Many edits change no facts, so stage only the diff to avoid unnecessary index writes.
    stage_document_changes(
        store, removed=old_docs.exceptAll(new_docs), added=new_docs.exceptAll(old_docs)
    )


def stage_revisions(store: Store, revisions: DataFrame) -> None:
    """Stage updates to a store's records and index, to be committed by the next ``publish``.

    Only the latest revision of each page is extracted, and only if it is newer than the stored one.
    """
    previous_records = _read_records(store) if has_index(store) else None
    page_states = extract_page_states(
        _get_unapplied_revisions(store, "records", revisions)
    ).select(STATE_COLUMNS)
    changes = store.upsert("records", page_states, ["page_id"])
    if previous_records is not None:
        _stage_document_updates(store, previous_records, changes)


def stage_texts(store: Store, revisions: DataFrame) -> None:
    """Stage updates to a store's full-text index, creating the index if it does not exist."""
    changes = materialize(_get_unapplied_revisions(store, "pages", revisions))
    store.upsert("pages", changes.select("page_id", *EDIT_ORDER), ["page_id"])
    added_docs = article_documents(drop_incomplete(changes))
    if has_index(store):
        changed_doc_ids = changes.select(F.col("page_id").alias("doc_id"))
        stage_document_changes(
            store,
            semi_join(store.read("docs"), changed_doc_ids, ["doc_id"]),
            added_docs,
        )
    else:
        stage_index(store, added_docs, [DEFAULT_FIELD])


def merge_revisions(revisions: DataFrame, path: str) -> None:
    """Apply edits, moves, creations and deletions to the records and index saved at a path."""
    store = Store(revisions.sparkSession, path)
    if "records" not in store:
        raise FileNotFoundError(f"No records have been saved at {path}.")
    with scratch_scope(store.spark):
        stage_revisions(store, revisions)
    store.publish()
