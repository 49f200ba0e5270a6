"""Tests that sketch estimates stay within their documented error bounds."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from factatlas.operators import sketches
from factatlas.schemas import RECORDS_SCHEMA
from tests.support.build import make_df
from tests.support.compare import collect_rows

ARTICLES_SCHEMA = "ns INT, wikitext STRING"


@pytest.fixture(scope="module")
def texts():
    """Generate texts with a few heavy hitters and more distinct words than sketch counters."""
    rng = random.Random(6)
    return [[f"w{int(1e7 ** rng.random())}" for _ in range(100)] for _ in range(1000)]


@pytest.fixture(scope="module")
def articles(spark, texts):
    rows = [
        (n % 2, " ".join(words) + "<!-- hidden -->") for n, words in enumerate(texts)
    ]
    return make_df(spark, [*rows, (14, ""), (14, "?!")], ARTICLES_SCHEMA)


def test_vocabulary_sizes(articles, texts):
    actual = {
        scope: counts
        for scope, *counts in collect_rows(sketches.estimate_vocabulary_sizes(articles))
    }
    docs_by_scope = {
        "0": texts[::2],
        "1": texts[1::2],
        "14": [[], []],
        "all": [*texts, [], []],
    }
    assert actual.keys() == docs_by_scope.keys()
    for scope, docs in docs_by_scope.items():
        term_count = pytest.approx(len(set().union(*docs)), rel=0.05)
        posting_count = sum(len(set(words)) for words in docs)
        assert actual[scope] == [
            len(docs),
            sum(map(len, docs)),
            term_count,
            posting_count,
        ]


def test_vocabulary_size_is_zero_for_empty_input(spark):
    assert collect_rows(
        sketches.estimate_vocabulary_sizes(make_df(spark, [], ARTICLES_SCHEMA))
    ) == [("all", 0, 0, 0, 0)]


def test_large_article_uses_linear_memory(spark):
    large_article = make_df(
        spark, [(0, " ".join(f"w{n}" for n in range(200_000)))], ARTICLES_SCHEMA
    )
    actual = sketches.estimate_vocabulary_sizes(large_article)
    assert collect_rows(actual, "tokens", "approx_postings") == [(200_000, 200_000)] * 2


def test_frequent_terms(articles, texts):
    counts = Counter(word for words in texts for word in words)
    total = counts.total()
    actual = collect_rows(sketches.estimate_frequent_terms(articles))
    frequent_terms = {term for term, count in counts.items() if count >= total / 1000}
    assert frequent_terms
    assert frequent_terms <= {term for term, _, _ in actual}
    for term, estimate, total_tokens in actual:
        assert total_tokens == total
        assert counts[term] >= total / 2000
        assert abs(estimate - counts[term]) <= total / 2000


def test_fact_quantiles(spark):
    rng = random.Random(8)
    areas = sorted(float(round(rng.lognormvariate(8, 2)) + 1) for _ in range(30_000))
    input_areas = [*rng.sample(areas, len(areas)), None, 0.0, -1.0, math.nan, math.inf]
    records = [
        {"page_id": n, "title": str(n), "area": area}
        for n, area in enumerate(input_areas)
    ]
    actual = collect_rows(
        sketches.estimate_fact_quantiles(make_df(spark, records, RECORDS_SCHEMA))
    )
    assert [row[:2] for row in actual] == [
        ("area", percentile) for percentile in sketches.PERCENTILES
    ]
    for _, percentile, value, count in actual:
        assert count == len(areas)
        assert 100 * bisect_left(areas, value) / count <= percentile + 0.5
        assert 100 * bisect_right(areas, value) / count >= percentile - 0.5
