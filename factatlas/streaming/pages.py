"""Streaming jobs for dump files and page revisions. Each job keeps its tables in a ``Store``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from factatlas.plans.extraction import select_valid_records, page_outcomes
from factatlas.plans.updates import stage_revisions, stage_texts
from factatlas.schemas import FACTS, TITLES_SCHEMA
from factatlas.sources import dumps
from factatlas.sources.store import Store
from factatlas.streaming.feeds import FILES_PER_BATCH, start_store_stream, merge_into


def _aggregate_titles(titles: DataFrame) -> DataFrame:
    return (
        titles.groupBy("title")
        .agg(
            F.sum("record_count").alias("record_count"),
            F.min(F.struct("page_id", *FACTS)).alias("first"),
        )
        .select("title", "record_count", "first.*")
    )


def _stage_dump_pages(store: Store, texts: DataFrame) -> None:
    outcomes = dumps.parse_chunk_batch(texts, page_outcomes)
    records = select_valid_records(outcomes).withColumn("record_count", F.lit(1))
    merge_into(store, "titles", records, ["title"], _aggregate_titles)
    store.append("quarantine", dumps.damaged_pages(outcomes))


def start_dumps_stream(
    spark: SparkSession,
    dump_dir: str,
    path: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Stream dump files into ``titles``, which holds the first record and record count per title.

    Malformed pages are appended to the ``quarantine`` table.
    """
    stream_df = dumps.read_chunk_stream(spark, dump_dir, files_per_batch)
    return start_store_stream(stream_df, path, _stage_dump_pages, interval)


def read_titles(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``titles`` table maintained by ``start_dumps_stream``."""
    return Store(spark, path).read_or_empty("titles", TITLES_SCHEMA)


def start_records_stream(
    revisions: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Apply revisions to the records read by ``read_current_records`` and their index, if any."""
    return start_store_stream(revisions, path, stage_revisions, interval)


def start_text_index_stream(
    revisions: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a full-text index of each page's latest revision, searchable via ``read_index``.

    ``path`` may be new or contain the index of a dump that the revisions are applied on top of.
    """
    return start_store_stream(revisions, path, stage_texts, interval)
