"""Queries that run each streaming job on a source table until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession

from factatlas.plans.updates import read_current_records
from factatlas.queries import inputs
from factatlas.schemas import TABLE_SCHEMAS
from factatlas.sources.index_files import read_index
from factatlas.sources.store import Store
from factatlas.sources.tables import read_table, table_path
from factatlas.sources.workspace import new_scratch_path
from factatlas.streaming import alerts, pages, requests
from factatlas.streaming.feeds import read_feed


def _read_table_stream(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return read_feed(spark, table_path(tables, name), TABLE_SCHEMAS[name])


def stream_current_records(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest facts for every country page in the change feed."""
    path = new_scratch_path(spark, "current-records")
    pages.start_records_stream(
        _read_table_stream(spark, tables, "page_revisions"), path
    ).awaitTermination()
    return inputs.stringify_array_column(read_current_records(spark, path))


def stream_index_updates(spark: SparkSession, tables: str) -> DataFrame:
    """Update a full-text index incrementally from the change feed and return its term dictionary."""
    path = new_scratch_path(spark, "live-index")
    pages.start_text_index_stream(
        _read_table_stream(spark, tables, "page_revisions"), path
    ).awaitTermination()
    return read_index(spark, path).term_stats.select("term", "df", "total_tf")


def stream_saved_search_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Return one alert per saved search and page, from revisions containing all search terms."""
    path = new_scratch_path(spark, "alerts")
    searches = read_table(spark, tables, "saved_searches")
    alerts.start_alerts_stream(
        _read_table_stream(spark, tables, "page_revisions"), searches, path
    ).awaitTermination()
    return Store(spark, path).read("alerts")


def stream_answer_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Return the reply log, with one row per received request, valid or not."""
    path = new_scratch_path(spark, "replies")
    index_path = inputs.save_country_index(spark, tables)
    request_stream = _read_table_stream(spark, tables, "search_requests")
    requests.start_replies_stream(request_stream, index_path, path).awaitTermination()
    return Store(spark, path).read("replies").drop("shown_count")


def stream_request_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate search traffic and input errors by hour and requested field."""
    path = new_scratch_path(spark, "traffic")
    requests.start_traffic_stream(
        _read_table_stream(spark, tables, "search_requests"), path
    ).awaitTermination()
    return Store(spark, path).read("hours")


def stream_request_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Sessionize the requests of each ``session_id`` into visits with a 30-minute inactivity gap."""
    path = new_scratch_path(spark, "visits")
    requests.start_visits_stream(
        _read_table_stream(spark, tables, "search_requests"), path
    ).awaitTermination()
    return Store(spark, path).read("visits")
