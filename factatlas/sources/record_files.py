"""Read and write records grouped by title as Parquet or JSON Lines, and read legacy text output.

Both formats have exactly one entry per title. In Parquet, it is a row of the ``titles`` table, and
the ``members`` table holds all records sorted by title. In JSON, it is a single line containing
all of the title's records, which must therefore fit in memory.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from factatlas.functions import literals
from factatlas.functions.columns import with_optimizer_barrier
from factatlas.limits import LINE_RECORDS
from factatlas.operators.records import title_entries
from factatlas.schemas import GROUP_COLUMNS, RECORDS_SCHEMA
from factatlas.sources.files import drafted, source_file_name
from factatlas.sources.tables import save_table
from factatlas.sources.workspace import materialize

FORMATS = ("parquet", "json")
DATA_FILE_PREFIX = "part-"


def _is_parquet(file_format: str) -> bool:
    if file_format not in FORMATS:
        raise ValueError(
            f"Unknown record format {file_format!r}; use one of {FORMATS}."
        )
    return file_format == "parquet"


def _nest_records_by_title(records: DataFrame) -> DataFrame:
    max_records = LINE_RECORDS.of(records.sparkSession)
    count = F.col("record_count")
    error_template = f"%s has %d records. Use Parquet, or raise {LINE_RECORDS.setting}."
    limit_check = F.when(
        count > max_records,
        F.raise_error(F.format_string(error_template, "title", count)),
    )
    record = F.struct(*records.drop(*GROUP_COLUMNS).columns).alias("record")
    sorted_records = F.sort_array(F.collect_list(F.struct("record_no", record)))
    by_title = records.groupBy(
        "title", limit_check.otherwise(count).alias("record_count")
    )
    return by_title.agg(sorted_records["record"].alias("records"))


def write_records(records: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write the output of ``group_by_title`` to a new directory. Fail if it exists."""
    if not _is_parquet(file_format):
        _nest_records_by_title(records).write.mode("errorifexists").json(path)
        return
    sort_cols = ["title", "record_no"]
    with drafted(records.sparkSession, path, "members", "titles") as (
        members_path,
        titles_path,
    ):
        members = save_table(
            records.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols),
            members_path,
        )
        title_entries(members).write.parquet(titles_path)


def _get_record_schema(schema: StructType | str) -> StructType:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return StructType([field for field in struct_type if field.name != "title"])


def read_records(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: StructType | str = RECORDS_SCHEMA,
) -> DataFrame:
    """Read back the rows passed to ``write_records``, using the given record ``schema``.

    Marker and checksum files are skipped.
    """
    record_schema = _get_record_schema(schema)
    if _is_parquet(file_format):
        group_schema = StructType.fromDDL(
            "title STRING, record_no BIGINT, record_count BIGINT"
        )
        return spark.read.schema(StructType([*group_schema, *record_schema])).parquet(
            f"{path}/members"
        )
    line_schema = StructType.fromDDL("title STRING, record_count BIGINT").add(
        "records", ArrayType(record_schema)
    )
    record_no = (F.col("before") + 1).cast("long").alias("record_no")
    return (
        spark.read.schema(line_schema)
        .json(path)
        .select(
            "title", "record_count", F.posexplode("records").alias("before", "record")
        )
        .select("title", record_no, "record_count", "record.*")
    )


def read_title_entries(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: StructType | str = RECORDS_SCHEMA,
) -> DataFrame:
    """Read the ``title_entries`` of a dataset written by ``write_records``."""
    entries = title_entries(read_records(spark, path, file_format, schema))
    if _is_parquet(file_format):
        return spark.read.schema(entries.schema).parquet(f"{path}/titles")
    return entries


def _is_data_file() -> Column:
    return F.col("file_name").startswith(DATA_FILE_PREFIX)


def read_record_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory's ``part-`` files as ``line_id``, ``file_name``, ``block`` and ``raw_line``.

    Other files are never opened. Large files are split into blocks that are read in parallel, and
    line IDs are consecutive within each block.
    """
    text_df = spark.read.options(lineSep="\n", recursiveFileLookup="true").text(folder)
    block = F.struct("_metadata.file_path", "_metadata.file_block_start")
    return (
        text_df.select(source_file_name(), block, "value")
        .toDF("file_name", "block", "raw_line")
        .where(_is_data_file())
        .withColumn("line_id", F.monotonically_increasing_id())
    )


def _materialize_with_entry(lines: DataFrame, entry: Column) -> DataFrame:
    return materialize(
        lines.withColumn("entry", with_optimizer_barrier(entry))
        .withColumn("raw_line", F.when(F.isnull("entry.title"), F.col("raw_line")))
        .select(*lines.columns, "entry.title", "entry.records")
    )


def parse_record_lines(lines: DataFrame) -> DataFrame:
    """Add ``title`` and ``records`` to lines from data files. Both are null for malformed lines.

    Lines are parsed during the scan and materialized. Only malformed lines keep their
    ``raw_line``. The Python fallback runs only on lines that may be literals in an unusual format.
    """
    # Lines containing invalid UTF-8 are treated as malformed.
    line = F.try_validate_utf8("raw_line")
    parsed_lines = _materialize_with_entry(
        lines.where(_is_data_file()), literals.parse_regular_literal(line)
    )
    needs_fallback = F.coalesce(literals.may_be_literal(line), F.lit(False))
    fallback_lines = parsed_lines.where(needs_fallback).select(lines.columns)
    if fallback_lines.count() == 0:
        return parsed_lines
    return parsed_lines.where(~needs_fallback).union(
        _materialize_with_entry(fallback_lines, literals.parse_literal(line))
    )


def with_line_numbers(parsed_lines: DataFrame) -> DataFrame:
    """Replace ``block`` with a per-file ``line_no``, computed from cumulative block line counts."""
    if "line_no" in parsed_lines.columns:
        return parsed_lines
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets = (
        parsed_lines.groupBy("file_name", "block")
        .agg(F.count("*").alias("lines"), F.max("line_id").alias("last_id"))
        .select("block", (cumulative_lines - F.col("last_id")).alias("offset"))
    )
    line_no = (F.col("line_id") + F.col("offset")).alias("line_no")
    return parsed_lines.join(offsets, "block").select(
        "line_id", "file_name", line_no, "raw_line", "title", "records"
    )


def get_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the malformed lines from ``parse_record_lines`` with their file and line number."""
    rejected_lines = (
        with_line_numbers(parsed_lines)
        .where(F.isnull("title"))
        .drop("title", "records")
    )
    return rejected_lines.withColumn("raw_line", F.make_valid_utf8("raw_line"))
