"""Streaming jobs match the equivalent batch results across incremental input and restarts."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from factatlas.operators.documents import article_documents
from factatlas.operators.indexing import build_index
from factatlas.plans.updates import read_current_records
from factatlas.queries import inputs, streams_sql
from factatlas.schemas import REQUESTS_SCHEMA, TABLE_SCHEMAS
from factatlas.search.single import search_terms
from factatlas.sources.index_files import read_index
from factatlas.sources.store import Store
from factatlas.sources.tables import read_table
from factatlas.streaming import alerts, pages, requests
from factatlas.streaming.feeds import read_feed
from tests.support import build
from tests.support.awkward import write_edge_case_tables
from tests.support.build import (
    infobox,
    timestamp_at_minute,
    make_page_xml,
    make_request,
)
from tests.support.compare import (
    assert_rows_equal,
    collect_rows,
    run_duckdb_sql,
    collect_column,
)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> Path:
    return write_edge_case_tables(tmp_path_factory.mktemp("tables"))


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def deliver_in_two_runs(spark, tables, inbox):
    """Stream a table in random order as two overlapping batches, restarting the job in between."""

    def deliver(table_name, start_stream):
        table = pq.read_table(tables / f"{table_name}.parquet")
        indices = random.Random(4).sample(range(table.num_rows), table.num_rows)
        midpoint = len(indices) // 2
        for batch_number, batch_indices in enumerate(
            [indices[: midpoint + 10], indices[midpoint:]]
        ):
            pq.write_table(table.take(batch_indices), inbox / f"{batch_number}.parquet")
            start_stream(
                read_feed(spark, str(inbox), TABLE_SCHEMAS[table_name])
            ).awaitTermination()

    return deliver


def assert_matches_sql(actual_df, sql, tables):
    expected = run_duckdb_sql(sql, tables)
    assert expected.num_rows > 0
    assert_rows_equal(actual_df.select(expected.column_names), collect_rows(expected))


def test_current_records(spark, tables, path, deliver_in_two_runs):
    deliver_in_two_runs(
        "page_revisions", lambda feed: pages.start_records_stream(feed, path)
    )
    assert_matches_sql(
        inputs.stringify_array_column(read_current_records(spark, path)),
        streams_sql.CURRENT_RECORDS,
        tables,
    )


def test_text_index(spark, tables, path, deliver_in_two_runs):
    deliver_in_two_runs(
        "page_revisions", lambda feed: pages.start_text_index_stream(feed, path)
    )
    assert_matches_sql(
        read_index(spark, path).term_stats, streams_sql.CURRENT_DICTIONARY, tables
    )


def test_alerts(spark, tables, path, deliver_in_two_runs):
    searches_df = read_table(spark, str(tables), "saved_searches")
    deliver_in_two_runs(
        "page_revisions",
        lambda feed: alerts.start_alerts_stream(feed, searches_df, path),
    )
    assert_matches_sql(Store(spark, path).read("alerts"), streams_sql.ALERTS, tables)


def test_replies(spark, tables, path, deliver_in_two_runs):
    index = inputs.save_country_index(spark, str(tables))
    deliver_in_two_runs(
        "search_requests", lambda feed: requests.start_replies_stream(feed, index, path)
    )
    assert_matches_sql(Store(spark, path).read("replies"), streams_sql.REPLIES, tables)


def test_traffic(spark, tables, path, deliver_in_two_runs):
    deliver_in_two_runs(
        "search_requests", lambda feed: requests.start_traffic_stream(feed, path)
    )
    assert_matches_sql(
        Store(spark, path).read("hours"), streams_sql.HOURLY_TRAFFIC, tables
    )


def test_visits(spark, tables, path, deliver_in_two_runs):
    deliver_in_two_runs(
        "search_requests", lambda feed: requests.start_visits_stream(feed, path)
    )
    assert_matches_sql(Store(spark, path).read("visits"), streams_sql.VISITS, tables)


def test_late_request_merges_visits_and_too_late_request_goes_to_late_table(
    spark, path, inbox
):
    def ingest_and_read_visits(file_name, *new_requests):
        build.write_parquet(inbox / file_name, new_requests, REQUESTS_SCHEMA)
        requests.start_visits_stream(
            read_feed(spark, str(inbox), REQUESTS_SCHEMA), path
        ).awaitTermination()
        return Store(spark, path).read("visits")

    assert (
        ingest_and_read_visits(
            "1", make_request(1, "-cap a", at=0), make_request(2, "-exit", at=60)
        ).count()
        == 2
    )
    late_request = make_request(3, None, at=30, delay=1440)
    too_late_request = make_request(4, None, at=90, delay=1441)
    assert_rows_equal(
        ingest_and_read_visits("2", late_request, too_late_request),
        [(1, timestamp_at_minute(0), timestamp_at_minute(60), 3, True)],
    )
    assert collect_column(Store(spark, path).read("late"), "request_id") == [4]


@pytest.mark.parametrize("published", [False, True])
def test_batch_is_counted_exactly_once_on_crash_before_or_after_publish(
    spark, path, inbox, monkeypatch, published
):
    def run_stream():
        requests.start_traffic_stream(
            read_feed(spark, str(inbox), REQUESTS_SCHEMA), path
        ).awaitTermination()

    def crash_on_publish(store, original_publish=Store.publish, **metadata):
        if published:
            original_publish(store, **metadata)
        raise OSError("a crash made up for the test")

    build.write_parquet(
        inbox / "1",
        [make_request(1, "-cap a"), make_request(2, "-cap")],
        REQUESTS_SCHEMA,
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "publish", crash_on_publish)
        run_stream()
    run_stream()
    assert Store(spark, path).version == 1
    assert_rows_equal(
        Store(spark, path).read("hours"),
        [(timestamp_at_minute(0), "capital", 2, 1, 1, 0.0)],
    )


def test_no_batch_is_skipped_after_checkpoint_loss(spark, path, inbox, tmp_path):
    build.write_parquet(inbox / "1", [make_request(1, "-cap a")], REQUESTS_SCHEMA)
    requests.start_traffic_stream(
        read_feed(spark, str(inbox), REQUESTS_SCHEMA), path
    ).awaitTermination()
    restored_path = str(tmp_path / "restored")
    shutil.copytree(path, restored_path, ignore=shutil.ignore_patterns("checkpoint"))
    build.write_parquet(inbox / "2", [make_request(2, "-cap b")], REQUESTS_SCHEMA)
    requests.start_traffic_stream(
        read_feed(spark, str(inbox), REQUESTS_SCHEMA), restored_path
    ).awaitTermination()
    assert collect_column(Store(spark, restored_path).read("hours"), "requests") == [2]


def test_keeps_lowest_page_id_per_title_even_if_its_file_arrives_last(
    spark, path, inbox
):
    higher_id_page = make_page_xml(9, "Alder", infobox(capital="Later"))
    # The truncated page is synthetic test data.
    build.write_dump(
        inbox / "a.xml",
        [higher_id_page, make_page_xml(3, "Birch", infobox()), "<page>cut off"],
    )
    pages.start_dumps_stream(spark, str(inbox), path).awaitTermination()
    build.write_dump(inbox / "b.xml", [higher_id_page])
    build.write_dump(
        inbox / "c.xml", [make_page_xml(2, "Alder", infobox(capital="Mira"))]
    )
    pages.start_dumps_stream(
        spark, str(inbox), path, files_per_batch=1
    ).awaitTermination()

    store = Store(spark, path)
    assert_rows_equal(
        store.read("titles").select("title", "record_count", "page_id", "capital"),
        [("Alder", 3, 2, "Mira"), ("Birch", 1, 3, None)],
    )
    assert collect_rows(store.read("quarantine"), "file_name", "status") == [
        ("a.xml", "malformed")
    ]
