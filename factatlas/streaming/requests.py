"""Streaming jobs for search requests. Each job keeps its tables in a ``Store``."""

from functools import lru_cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from factatlas.operators.index import Index
from factatlas.search.answers import summarize_replies
from factatlas.search.requests import (
    ERROR_STATUSES,
    EXIT_LINE,
    deduplicate_requests,
    parse_requests,
)
from factatlas.sources.index_files import read_index
from factatlas.sources.store import Store
from factatlas.sources.workspace import materialize
from factatlas.streaming.feeds import start_store_stream, merge_into, filter_new_rows

# Timestamps are compared as epoch microseconds, which are independent of the session time zone.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
VISIT_GAP_MICROS = MICROS_PER_HOUR // 2
MAX_VISIT_DELAY_MICROS = 24 * MICROS_PER_HOUR


def _elapsed_micros(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def _floor_timestamp(timestamp_column: str, bucket_micros: int) -> Column:
    micros = F.unix_micros(timestamp_column)
    return F.timestamp_micros(micros - F.pmod(micros, bucket_micros))


def _deduplicate_and_record_requests(store: Store, batch: DataFrame) -> DataFrame:
    """Return the batch's new requests, deduplicated, and append their IDs to the ``seen`` table."""
    new_requests = materialize(
        filter_new_rows(store, "seen", batch, "request_id").dropDuplicates(
            ["request_id"]
        )
    )
    store.append("seen", new_requests.select("request_id"))
    return new_requests


def start_replies_stream(
    requests: DataFrame, index_path: str, path: str, interval: str | None = None
) -> StreamingQuery:
    """Append one ``summarize_replies`` row per distinct request to the ``replies`` table.

    A rebuilt or updated index takes effect with the next batch, without a restart.
    """

    @lru_cache(maxsize=1)
    def load_index(version: int) -> Index:
        """Load the index, cached by version because opening it lists all of its files."""
        return read_index(requests.sparkSession, index_path)

    def stage_replies(store: Store, batch: DataFrame) -> None:
        index = load_index(Store(store.spark, index_path).version)
        new_requests = deduplicate_requests(
            filter_new_rows(store, "replies", batch, "request_id")
        )
        store.append("replies", summarize_replies(index, new_requests))

    return start_store_stream(requests, path, stage_replies, interval)


def _aggregate_hourly_traffic(hours: DataFrame) -> DataFrame:
    return hours.groupBy("hour_start", "answer_field").agg(
        *(
            F.sum(metric).alias(metric)
            for metric in ("requests", "plain_requests", "errors")
        ),
        F.max("max_delay_seconds").alias("max_delay_seconds"),
    )


def _stage_hourly_traffic(store: Store, batch: DataFrame) -> None:
    request_metrics = parse_requests(
        _deduplicate_and_record_requests(store, batch)
    ).select(
        _floor_timestamp("requested_at", MICROS_PER_HOUR).alias("hour_start"),
        F.coalesce("answer_field", F.lit("none")).alias("answer_field"),
        F.lit(1).alias("requests"),
        F.col("plain").cast("int").alias("plain_requests"),
        F.col("status").isin(*ERROR_STATUSES).cast("int").alias("errors"),
        (_elapsed_micros("requested_at", "received_at") / MICROS_PER_SECOND).alias(
            "max_delay_seconds"
        ),
    )
    merge_into(
        store,
        "hours",
        request_metrics,
        ["hour_start", "answer_field"],
        _aggregate_hourly_traffic,
    )


def start_traffic_stream(
    requests: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``hours``: requests, errors and delay per UTC hour and field, late data included."""
    return start_store_stream(requests, path, _stage_hourly_traffic, interval)


def _merge_visit_intervals(spans: DataFrame, group_key: Column) -> DataFrame:
    return (
        spans.withColumn("part", group_key)
        .groupBy("session_id", "part")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("requests").alias("requests"),
            F.bool_or("exited").alias("exited"),
        )
        .drop("part")
    )


def merge_visits(spans: DataFrame) -> DataFrame:
    """Merge each session's time intervals into visits, splitting on the inactivity gap.

    Intervals that start in the same 30-minute bucket always belong to the same visit and are
    pre-aggregated. This limits each window partition to 48 rows per day, even for a hot session.
    """
    window_spec = Window.partitionBy("session_id").orderBy("started_at")
    previous_max_end = F.max("ended_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    bucketed_spans = _merge_visit_intervals(
        spans, _floor_timestamp("started_at", VISIT_GAP_MICROS)
    )
    flagged_spans = bucketed_spans.withColumn(
        "after_gap", _elapsed_micros(previous_max_end, "started_at") > VISIT_GAP_MICROS
    )
    return _merge_visit_intervals(
        flagged_spans, F.count_if("after_gap").over(window_spec)
    )


def _stage_visits(store: Store, batch: DataFrame) -> None:
    new_requests = _deduplicate_and_record_requests(
        store, batch.where(F.isnotnull("session_id"))
    )
    is_too_late = (
        _elapsed_micros("requested_at", "received_at") > MAX_VISIT_DELAY_MICROS
    )
    spans = new_requests.where(~is_too_late).select(
        "session_id",
        F.col("requested_at").alias("started_at"),
        F.col("requested_at").alias("ended_at"),
        F.lit(1).alias("requests"),
        F.col("input_line").eqNullSafe(EXIT_LINE).alias("exited"),
    )
    merge_into(store, "visits", spans, ["session_id"], merge_visits)
    store.append("late", new_requests.where(is_too_late))


def start_visits_stream(
    requests: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Sessionize requests into the ``visits`` table using a 30-minute inactivity gap.

    A late request may merge two visits. Requests over a day late go to the ``late`` table instead.
    """
    return start_store_stream(requests, path, _stage_visits, interval)
