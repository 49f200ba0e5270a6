"""Batch intersection of a large number of posting list pairs.

Scanning one list per pair costs O(pairs * list size), and both factors grow with the data. Instead,
pairs are generated from each document's postings and filtered to the requested ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factatlas.limits import PAIRED_LISTS
from factatlas.skew.bloom import sieve
from factatlas.skew.joins import many_to_many_join, prefilter_by_key_hash
from factatlas.skew.tasks import repartition_by_row_count
from factatlas.sources.workspace import materialize


def other_key_columns(key: Sequence[str]) -> list[str]:
    """Return the key column names for the second posting list of a pair."""
    return [f"other_{column}" for column in key]


def _intersect_by_self_join(
    documents: DataFrame, pairs: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Pair each document's postings (``held``) and filter to ``pairs``, allowing false positives."""

    def get_key_fields(struct_name: str) -> list[Column]:
        return [F.col(struct_name)[column] for column in ("hash", *key)]

    other_key = other_key_columns(key)
    candidate_pairs = (
        documents.withColumn("one", F.explode("held"))
        .withColumn("other", F.explode("held"))
        .select(
            *get_key_fields("one"), *get_key_fields("other"), "doc_id", "one.impact"
        )
        .toDF("hash", *key, "other_hash", *other_key, "doc_id", "impact")
    )
    hashes = pairs.select(
        F.xxhash64(*key).alias("hash"), F.xxhash64(*other_key).alias("other_hash")
    )
    probable_matches, _ = sieve(candidate_pairs, hashes, *hashes.columns)
    return probable_matches.drop(*hashes.columns)


def _intersect_by_lookup(
    postings: DataFrame, pairs: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Scan the first posting list of each pair and semi-join it with the second."""
    other_key = other_key_columns(key)
    right_postings = postings.select("doc_id", *key).toDF("doc_id", *other_key)
    hashed_pairs = pairs.withColumn("pair_hash", F.xxhash64(*other_key))
    left_postings = many_to_many_join(
        postings, hashed_pairs, key, "doc_id", "pair_hash"
    ).drop("pair_hash")
    return left_postings.join(right_postings, right_postings.columns, "left_semi")


def intersect_posting_lists(
    postings: DataFrame, pairs: DataFrame, key: Sequence[str], scope: Sequence[str] = ()
) -> DataFrame:
    """Materialize the documents in both lists of each pair, with their ``impact`` in the first.

    ``postings`` must be materialized and have ``key``, ``doc_id`` and ``impact``; ``pairs`` has
    ``key`` and ``other_key_columns(key)``. Both lists of a pair must share the same ``scope``
    values. The result may include a few unrequested pairs. Documents in more than ``PAIRED_LISTS``
    lists would generate too many pairs, so they fall back to a lookup per requested pair.
    """
    other_key = other_key_columns(key)
    doc_key = ["doc_id", *scope]
    pairs = materialize(pairs.select(*key, *other_key).distinct())
    requested_keys = pairs.select(*key).union(pairs.select(*other_key)).distinct()
    postings = prefilter_by_key_hash(
        postings.select(*key, "doc_id", "impact"), requested_keys, key
    )
    counts = materialize(postings.groupBy(*doc_key).count())
    is_skewed = F.col("count") > PAIRED_LISTS.of(postings.sparkSession)
    num_postings, has_skew = counts.agg(
        F.zeroifnull(F.sum("count")), F.bool_or(is_skewed)
    ).first()
    if has_skew:
        skewed_postings, postings = sieve(postings, counts.where(is_skewed), *doc_key)
    doc_postings = F.collect_list(
        F.struct(F.xxhash64(*key).alias("hash"), *key, "impact")
    ).alias("held")
    documents = (
        repartition_by_row_count(postings, num_postings, *doc_key)
        .groupBy(*doc_key)
        .agg(doc_postings)
    )
    overlaps = _intersect_by_self_join(documents, pairs, key)
    if has_skew:
        overlaps = overlaps.unionByName(
            _intersect_by_lookup(materialize(skewed_postings), pairs, key)
        )
    return materialize(overlaps)
