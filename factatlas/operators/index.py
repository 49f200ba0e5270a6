"""An inverted index represented as three DataFrames and two statistics per field."""

import math
import zlib
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from factatlas.functions.columns import in_id_blocks, isin_strings
from factatlas.functions.text import Analyser
from factatlas.limits import FULL_SCAN_BYTES
from factatlas.sources.tables import (
    estimate_size_bytes,
    collect_distinct_if_few,
    coalesce_if_small,
)

TERM_KEY = ("field", "term")
TRIGRAM_KEY = ("field", "trigram")
TABLES_BY_TERM = ("postings", "term_stats", "ceilings")

# Terms are bucketed by this many leading characters, so a prefix search reads only one bucket.
BUCKET_PREFIX_LENGTH = 3


class FieldStats(NamedTuple):
    """A field's document count (documents with at least one token) and total token count."""

    docs: int = 0
    tokens: int = 0


def with_bucket(df: DataFrame, num_buckets: int, column: str = "term") -> DataFrame:
    """Add a ``bucket`` column by hashing the prefix of ``column``."""
    checksum = F.crc32(F.substring(column, 1, BUCKET_PREFIX_LENGTH))
    return df.withColumn("bucket", (checksum % num_buckets).cast("int"))


def has_numeric_ids(docs: DataFrame) -> bool:
    """Return whether ``doc_id`` has an integer type, which allows pruning by id range."""
    return isinstance(docs.schema["doc_id"].dataType, IntegralType)


def is_worth_pruning(docs: DataFrame) -> bool:
    """Return whether collecting the required document ids is cheaper than a full scan."""
    return has_numeric_ids(docs) and estimate_size_bytes(docs) > FULL_SCAN_BYTES.of(
        docs.sparkSession
    )


def prune_documents_to_hits(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """Prune a large ``docs`` to the materialized ``hits`` if they are few, else return it as is.

    The id filter is pushed down to the scan, so a persisted index reads one Parquet page per hit.
    """
    ids = (
        collect_distinct_if_few(coalesce_if_small(hits), "doc_id")
        if is_worth_pruning(docs)
        else None
    )
    return (
        docs if ids is None else docs.where(in_id_blocks("doc_id", set(ids) - {None}))
    )


@dataclass(frozen=True)
class Index:
    """An inverted index over a set of documents.

    Attributes:
        docs: ``doc_id`` and the stored fields.
        postings: ``field``, ``term``, ``doc_id``, term frequency ``tf``, field length ``dl``
            and the term's ``positions``.
        term_stats: ``field``, ``term``, document frequency ``df`` and total count ``total_tf``.
        field_stats: Document and token counts for each indexed field.
        buckets: If more than one, postings and term statistics are partitioned by ``bucket``.
        analyser: The analyser that tokenized the documents; queries must use the same one.
        trigrams, ceilings: The ``shortcuts`` tables, if they were persisted with the index.
        block_bits: Documents whose ids differ only in these bits share a block in ``ceilings``.
    """

    docs: DataFrame
    postings: DataFrame
    term_stats: DataFrame
    field_stats: Mapping[str, FieldStats]
    buckets: int = 1
    analyser: Analyser = Analyser.WORDS
    trigrams: DataFrame | None = None
    ceilings: DataFrame | None = None
    block_bits: int = 0

    @property
    def spark(self) -> SparkSession:
        """The Spark session that the tables belong to."""
        return self.docs.sparkSession

    @property
    def selective_length(self) -> int:
        """The approximate prefix length needed to match only a few terms.

        Grows by one per tenfold increase in tokens: five for a million, eleven for a trillion.
        """
        max_tokens = max(stats.tokens for stats in self.field_stats.values())
        return max(round(math.log10(max_tokens + 1)) - 1, 3)

    def _filtered(self, condition: Column, *table_names: str) -> Self:
        tables = {name: getattr(self, name) for name in table_names}
        filtered = {
            name: df.where(condition) for name, df in tables.items() if df is not None
        }
        return replace(self, **filtered)

    def where(self, condition: Column) -> Self:
        """Filter the index to the fields and terms matching a condition. Scores are unchanged."""
        return self._filtered(condition, *TABLES_BY_TERM, "trigrams")

    def _is_bucket_of(self, texts: Collection[str]) -> Column:
        buckets = {
            zlib.crc32(text[:BUCKET_PREFIX_LENGTH].encode()) % self.buckets
            for text in texts
        }
        return F.col("bucket").isin(buckets)

    def _in_buckets_of(self, terms: Collection[str]) -> Self:
        if self.buckets == 1:
            return self
        return self._filtered(self._is_bucket_of(terms), *TABLES_BY_TERM)

    def in_field(self, field: str) -> Self:
        """Filter the index to a single field."""
        return self.where(F.col("field") == field)

    def with_terms(self, terms: Collection[str]) -> Self:
        """Filter the index to the given terms, pruning partitions and Parquet pages."""
        return self._in_buckets_of(terms).where(isin_strings("term", terms))

    def with_prefix(self, prefix: str) -> Self:
        """Filter the index to the terms that start with ``prefix``."""
        index = (
            self._in_buckets_of([prefix])
            if len(prefix) >= BUCKET_PREFIX_LENGTH
            else self
        )
        return index.where(F.col("term").startswith(prefix))

    def with_trigrams(self, trigrams: Collection[str]) -> Self:
        """Filter the persisted trigram table to the given trigrams, pruning like ``with_terms``."""
        condition = self._is_bucket_of(trigrams) & isin_strings("trigram", trigrams)
        return self._filtered(condition, "trigrams")

    def pruned_for(self, terms_df: DataFrame) -> Self:
        """Prune a bucketed index to the terms in ``terms_df`` if few, else return it as is."""
        terms = collect_distinct_if_few(terms_df, "term") if self.buckets > 1 else None
        return self if terms is None else self.with_terms(terms)
