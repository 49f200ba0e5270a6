"""Shared streaming utilities: read a file source and apply each micro-batch exactly once.

Rows may be duplicated or arrive arbitrarily late, so a watermark could never evict state.
State is therefore kept in persisted tables rather than in executor memory. Each batch commits
its changes together with its batch ID, so a batch replayed after a crash is detected and skipped.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from factatlas.skew.joins import semi_join, prefilter_by_key_hash
from factatlas.sources import files
from factatlas.sources.store import Store
from factatlas.sources.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

FILES_PER_BATCH = 1000

# Stages the changes from one micro-batch in a store without publishing them.
BatchHandler = Callable[[Store, DataFrame], None]


def read_feed(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a directory of Parquet files (oldest first) or a single file as a stream."""
    if files.is_file(spark, path):
        # The file source only accepts directories and glob patterns.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return (
        spark.readStream.schema(schema)
        .options(maxFilesPerTrigger=files_per_batch)
        .parquet(path)
    )


def start_store_stream(
    stream_df: DataFrame,
    path: str,
    stage_batch: BatchHandler,
    interval: str | None = None,
) -> StreamingQuery:
    """Start writing a stream to the store at ``path``, resuming from its checkpoint.

    With a trigger ``interval`` such as ``"1 minute"``, the query keeps polling for new data.
    Without one, it processes all available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        store = Store(batch_df.sparkSession, path)
        # The query ID is tied to the checkpoint. A new checkpoint restarts batch numbers at 0.
        batch_id = f"{store.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}/{batch_number}"
        if store.notes.get("batch") == batch_id:
            log.info("Batch %d has already been applied to %s.", batch_number, path)
            return
        with scratch_scope(store.spark):
            stage_batch(store, batch_df)
        store.publish(batch=batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option("checkpointLocation", f"{path}/checkpoint").start()


def filter_new_rows(
    store: Store, table: str, df: DataFrame, key_column: str
) -> DataFrame:
    """Return the rows whose key is not yet in ``table``. ``df`` is evaluated more than once."""
    if table not in store:
        return df
    return df.join(
        prefilter_by_key_hash(store.read(table), df, [key_column]),
        key_column,
        "left_anti",
    )


def merge_into(
    store: Store,
    table: str,
    df: DataFrame,
    key_columns: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge ``df`` with the existing rows for the same keys and upsert the result into ``table``.

    ``merge_fn`` must be able to re-aggregate its own output, as sum and min can.
    """
    if table in store:
        df = materialize(merge_fn(df))
        df = df.unionByName(semi_join(store.read(table), df, key_columns))
    store.upsert(table, merge_fn(df), key_columns)
