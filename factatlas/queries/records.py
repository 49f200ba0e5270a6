"""Queries that import, export, validate and aggregate records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factatlas.operators import reports
from factatlas.operators.dump_checks import dump_file_report
from factatlas.operators.records import group_by_title
from factatlas.plans.extraction import import_lines
from factatlas.queries import inputs
from factatlas.schemas import FACTS
from factatlas.sources.record_files import read_records, write_records
from factatlas.sources.tables import read_table, repartition_small_scan
from factatlas.sources.workspace import new_scratch_path


def import_record_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Parse legacy record files into typed records, plus one row per rejected line."""
    lines = repartition_small_scan(read_table(spark, tables, "record_lines"), "line_id")
    records, quarantine = import_lines(lines, new_scratch_path(spark, "import"))
    accepted = records.select(
        "line_id", "record_no", F.lit("ok").alias("status"), "title", *FACTS
    )
    rejected = quarantine.select(
        "line_id", F.lit(0).alias("record_no"), F.lit("rejected").alias("status")
    )
    return inputs.stringify_array_column(
        accepted.unionByName(rejected, allowMissingColumns=True)
    )


def export_grouped_records(spark: SparkSession, tables: str) -> DataFrame:
    """Write all records as JSON Lines, one line per title, and read them back."""
    path = new_scratch_path(spark, "export")
    write_records(group_by_title(inputs.records(spark, tables)), path, "json")
    return inputs.flatten_title_groups(read_records(spark, path, "json"))


def validate_dump_files(spark: SparkSession, tables: str) -> DataFrame:
    """Report missing fragments, malformed pages and duplicate page IDs per dump file."""
    return dump_file_report(read_table(spark, tables, "dump_fragments"))


def title_fact_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Find titles with conflicting records, since only the first record per title is indexed."""
    return reports.find_title_conflicts(inputs.records(spark, tables))


def currency_language_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate country count, population, area and GDP per currency and per language."""
    return reports.compute_group_totals(inputs.records(spark, tables))


def rank_countries(spark: SparkSession, tables: str) -> DataFrame:
    """Rank all countries by population, area, GDP, density and GDP per capita."""
    return reports.rank_by_measures(inputs.records(spark, tables))
