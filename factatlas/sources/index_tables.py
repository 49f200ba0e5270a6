"""Store an index as bucketed catalog tables, for SQL queries and jobs that scan all postings.

The planner knows the tables' partitioning and sort order, so joining postings to their statistics,
or other tables to the documents, does not shuffle the index. Bucketing by term alone would cause
skew on frequent terms. Long posting lists are therefore salted into *slices*, which are bucketed
separately, and each term's statistics are replicated across its slices.

The tables are a snapshot. They persist across sessions if the catalog has a metastore.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factatlas.functions.text import Analyser
from factatlas.limits import HOT_KEY_ROWS
from factatlas.operators.index import TERM_KEY, FieldStats, Index
from factatlas.operators.indexing import postings_with_df
from factatlas.session import get_shuffle_partitions
from factatlas.sources.tables import single_row_df

SLICE_KEY = (*TERM_KEY, "slice")
TABLE_SUFFIXES = ("docs", "postings", "term_stats", "fields")


@dataclass(frozen=True)
class IndexTables:
    """The catalog tables ``<name>_docs``, ``_postings``, ``_term_stats`` and ``_fields``."""

    spark: SparkSession
    name: str

    def _table(self, suffix: str) -> DataFrame:
        return self.spark.table(f"{self.name}_{suffix}")

    def write(self, index: Index, base_path: str, buckets: int | None = None) -> None:
        """Create the tables in a new directory, with one bucket per shuffle partition by default."""
        buckets = buckets or get_shuffle_partitions(self.spark)

        def save_bucketed(suffix: str, df: DataFrame, *key_cols: str) -> None:
            # Repartitioning and bucketing use the same hash, so each bucket is one sorted file.
            writer = (
                df.repartition(buckets, *key_cols)
                .write.bucketBy(buckets, *key_cols)
                .sortBy(*key_cols)
            )
            writer.saveAsTable(
                f"{self.name}_{suffix}", "parquet", path=f"{base_path}/{suffix}"
            )

        num_slices = F.ceil(F.col("df") / HOT_KEY_ROWS.of(self.spark))
        slice_id = F.pmod(F.xxhash64("doc_id"), num_slices)
        all_slice_ids = F.sequence(F.lit(0), num_slices - 1)
        postings = (
            postings_with_df(index).withColumn("slice", slice_id).drop("bucket", "df")
        )
        term_stats = index.term_stats.withColumn(
            "slice", F.explode(all_slice_ids)
        ).drop("bucket")
        stats_structs = (
            F.struct(F.lit(field), *(F.lit(total).cast("long") for total in stats))
            for field, stats in index.field_stats.items()
        )
        fields_df = single_row_df(self.spark).select(
            F.inline(F.array(*stats_structs)).alias("field", *FieldStats._fields),
            F.lit(index.analyser.name).alias("analyser"),
        )
        save_bucketed("docs", index.docs, "doc_id")
        save_bucketed("postings", postings, *SLICE_KEY)
        save_bucketed("term_stats", term_stats, *SLICE_KEY)
        fields_df.write.saveAsTable(
            f"{self.name}_fields", "parquet", path=f"{base_path}/fields"
        )

    def read(self) -> Index:
        """Load the tables as a searchable ``Index``."""
        field_rows = self._table("fields").collect()
        return Index(
            docs=self._table("docs"),
            postings=self._table("postings").drop("slice"),
            term_stats=self._table("term_stats")
            .where(F.col("slice") == 0)
            .drop("slice"),
            field_stats={
                row.field: FieldStats(row.docs, row.tokens) for row in field_rows
            },
            analyser=Analyser[field_rows[0].analyser],
        )

    def postings_with_stats(self) -> DataFrame:
        """Join each posting to its term statistics using a bucketed join."""
        return (
            self._table("postings")
            .join(self._table("term_stats"), list(SLICE_KEY))
            .drop("slice")
        )

    def forget(self) -> None:
        """Drop the tables from the catalog. Their files remain, so existing DataFrames still work."""
        for suffix in TABLE_SUFFIXES:
            self.spark.sql("DROP TABLE IDENTIFIER(?)", [f"{self.name}_{suffix}"])
