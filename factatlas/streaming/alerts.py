"""Match saved searches against incoming revisions to generate alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from factatlas.functions.markup import preprocess_text
from factatlas.functions.text import distinct_tokens
from factatlas.operators.revisions import EDIT_ORDER, revisions_to_pages
from factatlas.skew.joins import prefilter_by_key_hash
from factatlas.sources.store import Store
from factatlas.sources.tables import repartition_small_scan
from factatlas.sources.workspace import materialize
from factatlas.streaming.feeds import start_store_stream, merge_into, filter_new_rows

ALERT_KEY = ["search_id", "page_id"]


def _with_anchor_term(searches: DataFrame) -> DataFrame:
    """Extract each search's ``needed`` terms, using the longest (likely rarest) as ``anchor``."""
    length_term_pairs = F.transform(
        "needed", lambda term: F.struct(F.length(term), term.alias("term"))
    )
    return materialize(
        searches.select("search_id", distinct_tokens("query_text").alias("needed"))
        .where(F.size("needed") > 0)
        .withColumn("anchor", F.array_max(length_term_pairs)["term"])
    )


def match_saved_searches(revisions: DataFrame, searches: DataFrame) -> DataFrame:
    """Return distinct (search, revision) pairs where the revision contains every query token.

    Each revision is filtered to the terms used by any search, then checked only against searches
    whose anchor term it contains, so frequent query terms add very little cost.
    """
    searches = _with_anchor_term(searches)
    terms = revisions_to_pages(revisions).select(
        "page_id",
        *EDIT_ORDER,
        F.explode(distinct_tokens(preprocess_text("wikitext"))).alias("term"),
    )
    terms_by_revision = materialize(
        prefilter_by_key_hash(
            terms, searches.select(F.explode("needed").alias("term")), ["term"]
        )
        .groupBy("page_id", *EDIT_ORDER)
        .agg(F.collect_set("term").alias("held"))
    )
    return (
        terms_by_revision.select("revision_id", F.explode("held").alias("anchor"))
        .join(searches, "anchor")
        .join(terms_by_revision, "revision_id")
        .where(F.size(F.array_except("needed", "held")) == 0)
        .select(*ALERT_KEY, *EDIT_ORDER)
    )


def _aggregate_alerts(alerts: DataFrame) -> DataFrame:
    return (
        alerts.groupBy(ALERT_KEY)
        .agg(
            F.min(F.struct("first_edited_at", "first_revision_id")).alias("first"),
            F.sum("matching_revisions").alias("matching_revisions"),
        )
        .select(
            *ALERT_KEY,
            "first.first_revision_id",
            "first.first_edited_at",
            "matching_revisions",
        )
    )


def start_alerts_stream(
    revisions: DataFrame, searches: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains ``alerts``, with one row per (search, page) ever matched.

    ``searches`` must have ``search_id`` and ``query_text``. Later edits do not retract an alert.
    """

    def stage_batch(store: Store, batch_df: DataFrame) -> None:
        new_revisions = filter_new_rows(
            store,
            "seen",
            repartition_small_scan(batch_df, "revision_id"),
            "revision_id",
        )
        alerts = (
            match_saved_searches(new_revisions, searches)
            .withColumnsRenamed({column: f"first_{column}" for column in EDIT_ORDER})
            .withColumn("matching_revisions", F.lit(1))
        )
        merge_into(store, "alerts", alerts, ALERT_KEY, _aggregate_alerts)
        store.append("seen", new_revisions.select("revision_id").distinct())

    return start_store_stream(revisions, path, stage_batch, interval)
