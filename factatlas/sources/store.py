"""Versioned Parquet tables with atomic multi-table commits.

A job writes new Parquet directories, then a small versioned manifest listing the directories of
every table. Readers use the latest manifest, so changes are atomic and a failed job exposes no
partial writes. Nothing is overwritten or deleted::

    <path>/manifests/000000000007.json
    <path>/data/<table>-<version>-<random>/part-*.parquet

Updates are merge-on-read: only changed rows and their keys are written, and readers drop superseded
rows with an anti join. A table is compacted only once updates are a significant fraction of its
size, and never if it is append-only, which limits write amplification to a small factor.
Concurrent writers are not supported.
"""

import json
import logging
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factatlas.sources import files

log = logging.getLogger(__name__)

# Compact a table after this many updates, if they make up at least this fraction of its size.
MERGE_AFTER = 8
COMPACTION_RATIO = 1 / 3


@dataclass(frozen=True)
class Layout:
    """The physical layout of a table's files, used for data skipping.

    Attributes:
        partition_by: Partition columns.
        sort_by: Columns to sort by within each file.
        gather: Shuffle by the partition columns first, or every task writes to every partition.
        page_rows: A lower row limit per Parquet page, for selective filters on sorted rows.
        bloom_filters: Columns used in point lookups whose values may be in any file.
    """

    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    gather: bool = False
    page_rows: int | None = None
    bloom_filters: Sequence[str] = ()

    def _parquet_options(self) -> dict[str, object]:
        options = (
            {"parquet.page.row.count.limit": self.page_rows} if self.page_rows else {}
        )
        for column in self.bloom_filters:
            options[f"parquet.bloom.filter.enabled#{column}"] = True
            # One false positive among a hundred or so lookup values forces a row group read.
            options[f"parquet.bloom.filter.fpp#{column}"] = 0.0001
            # Parquet keeps the smallest sufficient candidate filter, with sizes halving from 1 MB.
            options[f"parquet.bloom.filter.candidates.number#{column}"] = 11
            options["parquet.bloom.filter.adaptive.enabled"] = True
        return options

    def write(self, rows: DataFrame, path: str) -> None:
        """Write rows to a new directory using this layout."""
        if self.gather:
            # Unlike a repartition, a rebalance splits a skewed partition across multiple tasks.
            rows = rows.hint("rebalance", *self.partition_by)
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
        rows.write.options(**self._parquet_options()).partitionBy(
            *self.partition_by
        ).parquet(path)


DEFAULT_LAYOUT = Layout()


@dataclass(frozen=True)
class _Segment:
    """A data directory (``rows``) and a directory of ``keys`` that mark older rows as deleted.

    If ``update_bytes`` is set, the files store the segment's position in the table as ``_part``.
    """

    rows: str
    keys: str | None = None
    update_bytes: int | None = None


@dataclass
class _TableMetadata:
    schema: str
    layout: Layout
    parts: list[_Segment]
    key: Sequence[str] = ()

    @classmethod
    def from_manifest(cls, entry: dict) -> Self:
        segments = [
            _Segment(p["rows"], p["keys"], p.get("update_bytes"))
            for p in entry["parts"]
        ]
        return cls(entry["schema"], Layout(**entry["layout"]), segments, entry["key"])


class Store:
    """The latest published tables at a path, plus any changes staged through this instance.

    With ``fresh``, no existing tables or notes carry over into the next published version.

    Attributes:
        version: The latest manifest version, or 0 if nothing has been published.
        notes: Small JSON metadata values that are published with the tables.
    """

    def __init__(self, spark: SparkSession, path: str, fresh: bool = False):
        self.spark = spark
        self.path = path
        latest_file = files.get_last_entry_name(spark, f"{path}/manifests")
        manifest = (
            json.loads(files.read_text(spark, f"{path}/manifests/{latest_file}"))
            if latest_file
            else {}
        )
        self.version: int = manifest.get("version", 0)
        base_manifest = {} if fresh else manifest
        self.notes: dict = base_manifest.get("notes", {})
        self._tables = {
            name: _TableMetadata.from_manifest(entry)
            for name, entry in base_manifest.get("tables", {}).items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table. Later changes do not affect the DataFrame."""
        if name not in self:
            raise FileNotFoundError(
                f"No table {name!r} has been published at {self.path}."
            )
        return self._visible_rows(self._tables[name])

    def read_or_empty(self, name: str, schema: str) -> DataFrame:
        """Read a table, or return an empty DataFrame with ``schema`` if it does not exist yet."""
        return (
            self.read(name) if name in self else self.spark.createDataFrame([], schema)
        )

    def size_in_bytes(self, name: str) -> int:
        """Return the total size of a table's data files."""
        return sum(self._bytes_of(segment.rows) for segment in self._tables[name].parts)

    def replace(
        self, name: str, rows: DataFrame, layout: Layout = DEFAULT_LAYOUT
    ) -> DataFrame:
        """Replace the table's contents with ``rows`` and return the written rows."""
        segment = _Segment(self._write(name, rows, layout))
        self._tables[name] = _TableMetadata(
            rows.schema.toNullable().toDDL(), layout, [segment]
        )
        return self.read(name)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to a table, creating it if needed, and return the written rows."""
        return self.upsert(name, rows, key=())

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        stale: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert ``rows`` by ``key`` and return the written rows.

        If ``stale`` is given, its keys determine which existing rows are deleted, whether or not
        they are replaced. Key columns must be non-null and the same for all updates of a table.
        """
        if name not in self:
            return self.replace(name, rows)
        table = self._tables[name]
        if set(rows.columns) != set(StructType.fromDDL(table.schema).names):
            raise ValueError(
                f"The columns {rows.columns} are not those of the table {name!r}."
            )
        segment_index = F.lit(len(table.parts)).alias("_part")
        data_dir = self._write(name, rows.select("*", segment_index), table.layout)
        keys_dir = None
        if key:
            table.key = key
            keys_dir = (
                data_dir
                if stale is None
                else self._write(name, stale.select(*key, segment_index))
            )
        table.parts.append(
            _Segment(
                data_dir,
                keys_dir,
                sum(map(self._bytes_of, {data_dir, keys_dir} - {None})),
            )
        )
        if key and self._is_worth_rewriting(table):
            self._rewrite(name)
        return self._scan(table, [data_dir]).drop("_part")

    def compact(self) -> None:
        """Compact each updated table into one segment, so reads no longer need the anti join."""
        for name, table in list(self._tables.items()):
            if len(table.parts) > 1:
                self._rewrite(name)

    def publish(self, **notes: object) -> None:
        """Atomically commit all staged changes and notes, making them visible to readers."""
        self.notes.update(notes)
        version = self.version + 1
        tables = {name: asdict(table) for name, table in self._tables.items()}
        manifest = json.dumps(
            {"version": version, "notes": self.notes, "tables": tables}, indent=1
        )
        with files.drafted(self.spark, self.path, f"manifests/{version:012d}.json") as (
            staging_path,
        ):
            files.write_text(self.spark, staging_path, manifest)
        self.version = version
        log.info("Published version %d of %s.", version, self.path)

    def unused_paths(self) -> list[str]:
        """List paths orphaned by old versions and failed runs, deletable once no reader uses them."""
        segments = [
            segment for table in self._tables.values() for segment in table.parts
        ]
        referenced_dirs = {
            folder for segment in segments for folder in (segment.rows, segment.keys)
        }
        orphaned_dirs = (
            set(files.list_entry_names(self.spark, f"{self.path}/data"))
            - referenced_dirs
        )
        old_manifests = files.list_entry_names(self.spark, f"{self.path}/manifests")[
            :-1
        ]
        return [
            *(f"{self.path}/data/{folder}" for folder in sorted(orphaned_dirs)),
            *(f"{self.path}/manifests/{manifest}" for manifest in old_manifests),
        ]

    def _write(
        self, name: str, rows: DataFrame, layout: Layout = DEFAULT_LAYOUT
    ) -> str:
        folder = f"{name}-{self.version + 1}-{uuid.uuid4().hex}"
        layout.write(rows, f"{self.path}/data/{folder}")
        return folder

    def _bytes_of(self, folder: str) -> int:
        return files.size_in_bytes(self.spark, f"{self.path}/data/{folder}")

    def _is_worth_rewriting(self, table: _TableMetadata) -> bool:
        if len(table.parts) <= MERGE_AFTER:
            return False
        update_bytes = sum(segment.update_bytes or 0 for segment in table.parts)
        return update_bytes >= COMPACTION_RATIO * (
            update_bytes + self._bytes_of(table.parts[0].rows)
        )

    def _scan(self, table: _TableMetadata, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromDDL(table.schema).add("_part", "integer")
        # This option allows partition discovery across multiple root paths.
        reader = self.spark.read.schema(schema).option(
            "ignoreInvalidPartitionPaths", True
        )
        scan = reader.parquet(*(f"{self.path}/data/{folder}" for folder in folders))
        # Spark puts partition columns last, so restore the schema's column order.
        return scan.select(schema.names) if table.layout.partition_by else scan

    def _stacked(
        self, table: _TableMetadata, folders: Sequence[str | None]
    ) -> DataFrame:
        """Union ``folders`` (one or None per segment), reading all updates in a single scan."""
        scans, update_dirs = [], []
        for segment_index, (segment, folder) in enumerate(zip(table.parts, folders)):
            if folder and segment.update_bytes is None:
                scans.append(
                    self._scan(table, [folder]).withColumn(
                        "_part", F.lit(segment_index)
                    )
                )
            elif folder:
                update_dirs.append(folder)
        if update_dirs:
            scans.append(self._scan(table, update_dirs))
        return reduce(DataFrame.unionByName, scans)

    def _visible_rows(self, table: _TableMetadata) -> DataFrame:
        rows = self._stacked(table, [segment.rows for segment in table.parts]).alias(
            "old"
        )
        if any(segment.keys for segment in table.parts):
            delete_keys = self._stacked(
                table, [segment.keys for segment in table.parts]
            ).alias("new")
            key_conditions = [
                F.col(f"old.{column}") == F.col(f"new.{column}") for column in table.key
            ]
            is_older = F.col("old._part") < F.col("new._part")
            rows = rows.join(delete_keys, [*key_conditions, is_older], "left_anti")
        return rows.drop("_part")

    def _rewrite(self, name: str) -> None:
        self.replace(name, self.read(name), self._tables[name].layout)
