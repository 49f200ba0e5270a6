"""Ingest XML dump files and legacy record files into tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from factatlas.operators.articles import REJECTION_REASONS, verdict
from factatlas.operators.extraction import extract_records
from factatlas.operators.records import group_by_title
from factatlas.profiles import COUNTRY, Profile
from factatlas.schemas import AUDIT_SCHEMA
from factatlas.sources import dumps, record_files
from factatlas.sources.files import drafted
from factatlas.sources.store import Store
from factatlas.sources.tables import read_back, save_table
from factatlas.sources.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

FILES_PER_STEP = 1000
OUTPUT_TABLES = ("quarantine", "records")


def page_outcomes(pages: DataFrame, profile: Profile = COUNTRY) -> DataFrame:
    """Add a ``verdict`` to each row of ``read_pages`` and extract the facts of kept pages.

    When passed to ``read_pages``, this drops the article text before pages are materialized.
    Records, quarantine rows and counts then all come from a small table, and the dump is read
    only once.
    """
    is_kept = F.col("verdict") == "kept"
    classified = pages.withColumn(
        "verdict", F.when(F.col("status") == "valid", verdict(profile))
    )
    masked_columns = {
        c: F.when(is_kept, F.col(c)) for c in ("page_id", "title", "wikitext")
    }
    pruned = classified.withColumns(masked_columns).drop(
        "ns", "redirect_title", "revision_id", "edited_at"
    )
    return extract_records(pruned, profile)


def select_valid_records(outcomes: DataFrame) -> DataFrame:
    """Select the kept records from ``page_outcomes``, each with its ``file_name``."""
    return outcomes.where(F.col("verdict") == "kept").drop(
        "status", "raw_xml", "verdict"
    )


def load_dump(spark: SparkSession, dump_path: str, output_path: str) -> DataFrame:
    """Load dump files into a new typed table partitioned by ``status``, and read it back.

    Parseable pages go to ``status=valid``. Corrupt pages are quarantined, with their file name and
    raw XML, in ``status=malformed`` and ``status=bad_id``.
    """
    return save_table(dumps.read_pages(spark, dump_path), output_path, "status")


def extract_dump(
    spark: SparkSession,
    dump_path: str,
    output_path: str,
    file_format: str = "parquet",
    profile: Profile = COUNTRY,
) -> DataFrame:
    """Extract a dump's records, write them grouped by title, and read them back.

    Writes ``records`` and, for corrupt pages, ``quarantine`` under ``output_path``. Committed
    output is never overwritten, and a failed run leaves neither table behind.
    """
    with drafted(spark, output_path, *OUTPUT_TABLES) as (
        quarantine_path,
        records_path,
    ), scratch_scope(spark):
        outcomes = dumps.read_pages(
            spark, dump_path, partial(page_outcomes, profile=profile)
        )
        records = select_valid_records(outcomes).drop("file_name")
        dumps.damaged_pages(outcomes).write.parquet(quarantine_path)
        record_files.write_records(group_by_title(records), records_path, file_format)
    return record_files.read_records(
        spark, f"{output_path}/records", file_format, records.schema
    )


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read the audit ledger: page outcome counts per file processed by ``extract_in_steps``."""
    return Store(spark, path).read_or_empty("ledger", AUDIT_SCHEMA)


def _build_ledger_rows(
    file_names: DataFrame,
    outcomes: DataFrame,
    saved_records: DataFrame,
    profile: Profile,
) -> DataFrame:
    """Compute audit counts per file. Record and fact counts come from ``saved_records``."""
    fact_count = sum(
        (F.isnotnull(fact).cast("int") for fact in profile.facts), F.lit(0)
    )
    return (
        outcomes.select("file_name", "status", "verdict")
        .unionByName(
            saved_records.select("file_name", fact_count.alias("found")),
            allowMissingColumns=True,
        )
        .unionByName(file_names, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.count("status").alias("pages"),
            F.count_if(F.col("status") != "valid").alias("damaged"),
            *(
                F.count_if(F.col("verdict") == reason).alias(reason)
                for reason in REJECTION_REASONS
            ),
            F.count("found").alias("records"),
            F.zeroifnull(F.sum("found")).alias("facts"),
        )
    )


def _extract_step(
    store: Store, listing: DataFrame, batch: list[Row], profile: Profile
) -> None:
    """Extract a batch of consecutive files from ``listing`` and publish the results atomically."""
    first_file = batch[0].file_name
    last_file = batch[-1].file_name
    log.info("Extracting %d files, from %s to %s.", len(batch), first_file, last_file)
    batch_files = listing.where(F.col("file_name").between(first_file, last_file))
    paths = [path for file in batch for path in file.paths]
    with scratch_scope(store.spark):
        outcomes = dumps.read_pages(
            store.spark, paths, partial(page_outcomes, profile=profile)
        )
        saved_records = store.append("records", select_valid_records(outcomes))
        store.append("quarantine", dumps.damaged_pages(outcomes))
        store.append(
            "ledger",
            _build_ledger_rows(
                batch_files.select("file_name"), outcomes, saved_records, profile
            ),
        )
    store.publish()


def extract_in_steps(
    spark: SparkSession,
    dump_dir: str,
    store_path: str,
    files_per_step: int = FILES_PER_STEP,
    max_steps: int | None = None,
    profile: Profile = COUNTRY,
) -> int:
    """Incrementally extract the dump files that are not yet in the store's ledger.

    Each step publishes its ``records``, ``quarantine`` and ``ledger`` rows atomically, so the job
    can be killed and restarted at any point. Files are identified by name, which must be unique
    across subdirectories. Returns the number of files processed in this run.
    """
    store = Store(spark, store_path)
    listing = dumps.list_dump_files(spark, dump_dir)
    if "ledger" in store:
        listing = listing.join(store.read("ledger"), "file_name", "left_anti")
    file_count = step_count = 0
    with scratch_scope(spark):
        pending = listing = materialize(listing)
        while step_count != max_steps and (
            batch := pending.orderBy("file_name").take(files_per_step)
        ):
            _extract_step(store, listing, batch, profile)
            pending = listing.where(F.col("file_name") > batch[-1].file_name)
            file_count, step_count = file_count + len(batch), step_count + 1
    return file_count


def import_lines(lines: DataFrame, output_path: str) -> tuple[DataFrame, DataFrame]:
    """Parse record lines into typed ``records`` and ``quarantine`` tables under ``output_path``.

    ``lines`` is the output of ``read_record_lines``, or a table that already has a ``line_no``.
    Both outputs include each row's source file and line number. Returns them read back from disk.
    """
    spark = lines.sparkSession
    with drafted(spark, output_path, *OUTPUT_TABLES) as (
        quarantine_path,
        records_path,
    ), scratch_scope(spark):
        parsed = record_files.with_line_numbers(record_files.parse_record_lines(lines))
        record_no = (F.col("place") + 1).alias("record_no")
        records = parsed.select(
            "*", F.posexplode("records").alias("place", "record")
        ).select("line_id", "file_name", "line_no", "title", record_no, "record.*")
        rejected = record_files.get_rejected_lines(parsed)
        rejected.write.parquet(quarantine_path)
        records.write.parquet(records_path)
    return read_back(records, f"{output_path}/records"), read_back(
        rejected, f"{output_path}/quarantine"
    )
