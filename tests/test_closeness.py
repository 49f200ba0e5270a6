"""Test edit distance with transpositions and closeness ranking against a brute-force reference."""

import random
from itertools import product

import pytest
import regex
from pyspark.sql import functions as F

from factatlas.functions.text import osa_distance
from factatlas.operators.indexing import build_index
from factatlas.queries import search
from factatlas.queries.indexing_sql import DOCUMENTS
from factatlas.queries.search_sql import PARSED_REQUESTS
from factatlas.search import batch, single
from factatlas.search.closeness import closest_hits
from tests.support.brute_force import ReferenceField, edit_distance, rank_hits, tokens
from tests.support.build import make_df
from tests.support.compare import (
    assert_rows_equal,
    collect_rows,
    run_duckdb_sql,
    collect_column,
)


def build_test_index(spark, texts):
    return build_index(
        make_df(spark, texts.items(), "doc_id BIGINT, content STRING"), ["content"]
    )


def make_queries_df(spark, queries):
    return make_df(spark, zip(queries, queries), "query_id STRING, query STRING")


def expected_hits(reference, query, k):
    if near := regex.fullmatch(r'"([^"]*)"~([0-9]+)', query):
        hits, distances = reference.tightest(tokens(near[1]), int(near[2]))
    elif fuzzy := regex.fullmatch(
        r"(?!(?:AND|OR|NOT)~)([\p{L}\p{N}]+)~([012]?)", query
    ):
        hits, distances = reference.closest(fuzzy[1].lower(), int(fuzzy[2] or 2))
    else:
        return []
    return [
        (rank, doc, distances[doc], score) for rank, doc, score in rank_hits(hits, k)
    ]


def test_osa_distance_matches_reference_for_all_short_words(spark):
    words = ["".join(letters) for n in range(5) for letters in product("ab𝒸", repeat=n)]
    pairs = make_df(spark, product(words, words), "one STRING, other STRING")
    distances = (
        (*pair, edit_distance(*pair, swaps=True)) for pair in product(words, words)
    )
    assert_rows_equal(
        pairs.withColumn("distance", osa_distance(F.col("one"), F.col("other"), 2)),
        [
            (left, right, distance if distance <= 2 else None)
            for left, right, distance in distances
        ],
    )


def test_transposition_counts_as_one_edit_only_when_enabled(spark):
    index = build_test_index(spark, {1: "euro", 2: "peso"})
    assert collect_column(
        single.search_fuzzy(index, "content", "uero", 1, swaps=True), "doc_id"
    ) == [1]
    queries = make_queries_df(spark, ["uero~1"])
    assert collect_column(batch.fuzzy_hits(index, queries, swaps=True), "doc_id") == [1]
    assert collect_column(batch.fuzzy_hits(index, queries), "doc_id") == []


@pytest.mark.usefixtures("either_plans")
def test_closest_hits_match_brute_force(spark):
    rng = random.Random(8)

    def make_word(max_length):
        return "".join(rng.choices("abé", k=rng.randint(1, max_length)))

    def make_text(num_words):
        return " ".join(make_word(rng.choice([1, 1, 5, 8])) for _ in range(num_words))

    texts = {doc: make_text(rng.choice([0, 3, 9, 25])) for doc in range(120)}
    queries = {f"{make_word(8)}~{rng.choice(['', 0, 1, 2])}" for _ in range(40)} | {
        '""~2',
        "ab",
    }
    for _ in range(40):
        phrase = " ".join(make_word(1) for _ in range(rng.randint(1, 4)))
        queries.add(f'"{phrase}"~{rng.choice([0, 1, 2, 5, 16, 17, 1000])}')
    reference = ReferenceField(texts)
    actual = closest_hits(
        build_test_index(spark, texts), make_queries_df(spark, queries), 20
    )
    assert_rows_equal(
        actual.select("query_id", "rank", "doc_id", "distance", "score"),
        [
            (query, *hit)
            for query in queries
            for hit in expected_hits(reference, query, 20)
        ],
    )


def test_large_slop_scans_long_document_in_single_pass(spark):
    # Comparing every pair of positions of the two words would take 10 billion steps.
    texts = {
        gap: "b " * 100_000 + "x " * gap + "a " * 100_000 for gap in (9_998, 9_999)
    }
    actual = closest_hits(
        build_test_index(spark, texts), make_queries_df(spark, ['"a b"~10000'])
    )
    assert collect_rows(actual, "doc_id", "distance") == [(9_998, 10_000)]


@pytest.mark.slow
def test_search_by_closeness_matches_brute_force(spark, data_dir):
    tables_dir = data_dir / "sf0.01"
    reference = ReferenceField(
        dict(collect_rows(run_duckdb_sql(DOCUMENTS, tables_dir), "doc_id", "content"))
    )
    valid_requests = run_duckdb_sql(
        f"FROM ({PARSED_REQUESTS}) WHERE status = 'ok'", tables_dir
    )
    queries = collect_rows(valid_requests, "request_id", "query")
    expected = [
        (n, *hit)
        for n, query in queries
        for hit in expected_hits(reference, query, 150)
    ]
    assert expected
    assert_rows_equal(search.search_by_closeness(spark, str(tables_dir)), expected)
