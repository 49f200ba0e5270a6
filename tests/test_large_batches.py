"""Tests for shuffle volume in large search batches when no table is small enough to broadcast.

All words and texts are synthetic.
"""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from factatlas import limits
from factatlas.operators.documents import COUNTRY_FIELDS
from factatlas.operators.indexing import build_index
from factatlas.schemas import TABLE_SCHEMAS
from factatlas.search import answers, batch
from factatlas.search.requests import deduplicate_requests
from factatlas.session import overridden
from factatlas.sources.index_files import write_index
from factatlas.sources.store import Store
from factatlas.sources.workspace import materialize
from factatlas.streaming.requests import start_replies_stream
from tests.support.build import make_df, make_request, write_parquet
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.work import counted_work

QUERIES_SCHEMA = "query_id BIGINT, query STRING"


@pytest.fixture(autouse=True)
def no_small_tables(spark):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


def build_test_index(spark, texts):
    """Build an index where every third document has no capital and none has a currency."""
    doc_id = F.col("doc_id")
    facts = {field: F.format_string("c%d", doc_id) for field in COUNTRY_FIELDS[:-1]}
    facts |= {
        "capital": F.when(doc_id % 3 > 0, facts["capital"]),
        "currency": F.lit(""),
    }
    docs = make_df(
        spark, enumerate(texts), "doc_id BIGINT, content STRING"
    ).withColumns(facts)
    return build_index(materialize(docs), ["content"])


def test_few_queries_with_many_common_terms_shuffle_each_posting_once(spark):
    words = [f"w{n}" for n in range(10)]
    num_docs = 1000
    index = build_test_index(spark, [" ".join(words)] * num_docs)
    texts = list(map(" ".join, combinations(words, 8)))
    with overridden(spark, {limits.DIRECT_PAIRS.setting: 200_000}), counted_work(
        spark
    ) as metrics:
        hits = batch.keyword_hits(
            index, make_df(spark, enumerate(texts), QUERIES_SCHEMA), 3
        )
        actual = collect_rows(hits, "query_id", "rank", "doc_id")
    assert_rows_equal(
        actual,
        [(n, doc_id + 1, doc_id) for n in range(len(texts)) for doc_id in range(3)],
    )
    assert metrics.shuffled < 2 * num_docs * len(words)


def make_requests_df(spark, lines):
    rows = [make_request(n, line) for n, line in lines]
    return deduplicate_requests(make_df(spark, rows, TABLE_SCHEMAS["search_requests"]))


def test_task_size_is_bounded_for_mixed_request_lookups_and_answers(spark):
    index = build_test_index(
        spark, [f"common g{doc_id % 10} d{doc_id}" for doc_id in range(1000)]
    )
    lines = [(n, f"-pop +common +g{n % 10} -d{n}") for n in range(600)]
    settings = {limits.DIRECT_PAIRS.setting: 0, limits.TASK_ROWS.setting: 3000}
    with overridden(spark, settings), counted_work(spark) as metrics:
        answers_df = answers.answer_any_syntax(index, make_requests_df(spark, lines))
        actual = collect_rows(answers_df, "request_id", "answer")
    expected = [
        (n, f"c{doc_id}")
        for n, _ in lines
        for doc_id in range(n % 10, 1000, 10)
        if doc_id != n
    ]
    assert sorted(actual) == sorted(expected)
    assert metrics.most_in_a_task < len(expected) / 3


def test_lines_sharing_request_id_each_get_a_result(spark):
    lines = ["-cap one", "-cap two", "-curr two", "-cap (two", "-what (two"]
    requests = make_requests_df(spark, [(7, line) for line in lines])
    answers_df = answers.answer_any_syntax(
        build_test_index(spark, ["one", "two"]), requests
    )
    assert_rows_equal(
        answers_df.select("status", "error", "answer"),
        [
            *[
                ("no_answer", None, None),
                ("answered", None, "c1"),
                ("no_answer", None, None),
            ],
            *[
                ("broken_syntax", "unbalanced parentheses", None),
                ("unknown_flag", None, None),
            ],
        ],
    )


def test_task_size_is_bounded_for_range_query_hits(spark):
    index = build_test_index(spark, [f"g{doc_id % 4}" for doc_id in range(400)])
    queries = make_df(spark, [(n, f"[f{n} TO g0]") for n in range(300)], QUERIES_SCHEMA)
    with overridden(spark, {limits.TASK_ROWS.setting: 3000}), counted_work(
        spark
    ) as metrics:
        actual = collect_rows(batch.range_hits(index, queries), "query_id", "doc_id")
    assert sorted(actual) == [
        (n, doc_id) for n in range(300) for doc_id in range(0, 400, 4)
    ]
    assert metrics.most_in_a_task < 6000


def test_large_batch_shuffles_each_score_once(spark):
    index = build_test_index(spark, [f"g{doc_id % 20}" for doc_id in range(1000)])
    pairs = list(combinations(range(20), 2))
    queries = make_df(spark, enumerate(f"g{a} g{b}" for a, b in pairs), QUERIES_SCHEMA)
    with overridden(spark, {limits.DIRECT_PAIRS.setting: 0}), counted_work(
        spark
    ) as metrics:
        actual = collect_rows(batch.keyword_hits(index, queries), "query_id", "doc_id")
    expected = [
        (n, doc_id)
        for n, pair in enumerate(pairs)
        for doc_id in range(1000)
        if doc_id % 20 in pair
    ]
    assert sorted(actual) == expected
    assert metrics.shuffled < 1.5 * len(expected)


def test_partitioned_ranking_returns_same_hits(spark):
    divisors = range(2, 9)
    texts = [
        " ".join(f"by{n}" for n in divisors if doc_id % n == 0) for doc_id in range(900)
    ]
    index = build_test_index(
        spark, [f"{text} d{doc_id}" for doc_id, text in enumerate(texts)]
    )
    all_words = " ".join(f"by{n}" for n in divisors)
    query_texts = [
        all_words,
        f"{all_words} -d840",
        "by2 by7 -d14",
        "+by2 by3 -by5",
        "by2 -d2",
    ]
    queries = make_df(spark, enumerate(query_texts), QUERIES_SCHEMA)
    expected = collect_rows(batch.syntax_hits(index, queries, 5))
    assert len(expected) == 5 * len(query_texts)
    with overridden(
        spark, {limits.DIRECT_PAIRS.setting: 0, limits.TASK_ROWS.setting: 1000}
    ):
        assert_rows_equal(batch.syntax_hits(index, queries, 5), expected)


def test_replies_stream_does_not_shuffle_hits(spark, tmp_path):
    schema = TABLE_SCHEMAS["search_requests"]
    num_requests = 200
    index_path = str(tmp_path / "index")
    replies_path = str(tmp_path / "replies")
    write_index(build_test_index(spark, ["common"] * 400).docs, index_path, ["content"])
    requests = [make_request(n, f"-cap common x{n}") for n in range(num_requests)]
    write_parquet(tmp_path / "feed" / "0.parquet", requests, schema)
    request_stream = spark.readStream.schema(schema).parquet(str(tmp_path / "feed"))
    with overridden(spark, {limits.DIRECT_PAIRS.setting: 0}), counted_work(
        spark
    ) as metrics:
        start_replies_stream(
            request_stream, index_path, replies_path
        ).awaitTermination()
    replies = Store(spark, replies_path).read("replies").drop("score")
    assert_rows_equal(
        replies, [(n, "answered", 150, 100, 1, "c1") for n in range(num_requests)]
    )
    assert metrics.shuffled < 150 * num_requests / 3


def test_hits_and_answers_are_counted_without_shuffling_hits(spark):
    index = build_test_index(spark, ["common"] * 400)
    cases = list(enumerate([("-cap", 100), ("-curr", 0), ("-pop", 150)] * 70))
    requests = make_requests_df(
        spark, [(n, f"{flag} common x{n}") for n, (flag, _) in cases]
    )
    with overridden(spark, {limits.DIRECT_PAIRS.setting: 0}), counted_work(
        spark
    ) as metrics:
        replies = answers.summarize_replies(index, requests)
        actual = collect_rows(replies, "request_id", "hit_count", "shown_count")
    assert_rows_equal(actual, [(n, 150, shown_count) for n, (_, shown_count) in cases])
    assert metrics.shuffled < 150 * len(cases) / 3


def build_dense_index(spark, num_docs):
    """Return an index with many score ties, and its 12 words that each match half the documents."""
    words = [f"w{n}" for n in range(12)]
    doc_terms = (
        [word for n, word in enumerate(words) if (doc_id * 1237 >> n) % 2]
        for doc_id in range(num_docs)
    )
    return (
        build_test_index(
            spark,
            [
                " ".join([*terms, f"d{doc_id}"])
                for doc_id, terms in enumerate(doc_terms)
            ],
        ),
        words,
    )


def test_requests_with_many_common_terms_shuffle_less_than_one_posting_list_each(spark):
    num_docs = 3000
    index, words = build_dense_index(spark, num_docs)
    texts = list(map(" ".join, combinations(words, 9)))
    requests = make_requests_df(
        spark, [(n, f"-cap {text}") for n, text in enumerate(texts)]
    )
    expected = collect_rows(answers.summarize_replies(index, requests, 3))
    assert len(expected) == len(texts)
    with overridden(spark, {limits.DIRECT_PAIRS.setting: 0}), counted_work(
        spark
    ) as metrics:
        actual = collect_rows(answers.summarize_replies(index, requests, 3))
    assert_rows_equal(actual, expected)
    assert metrics.shuffled < len(texts) * num_docs / 2


@pytest.mark.parametrize("broadcast_keys", [160, 2_000_000])
def test_many_term_queries_return_same_hits_when_sliced(spark, broadcast_keys):
    index, words = build_dense_index(spark, 600)
    long_query = " ".join(words[:8])
    query_texts = [
        long_query,
        f"{long_query} -w9 -d55",
        f"+w10 (w11 AND w9) {long_query}",
        f"+d7 {long_query}",
        "w1 w2 d9",
    ]
    queries = make_df(
        spark, [*enumerate(query_texts), (9, f"({long_query})^0")], QUERIES_SCHEMA
    )
    expected = collect_rows(batch.syntax_hits(index, queries, 5))
    assert len(expected) == 5 * len(query_texts) + 1
    settings = {
        limits.DIRECT_PAIRS.setting: 0,
        limits.BROADCAST_KEYS.setting: broadcast_keys,
    }
    with overridden(spark, settings):
        assert_rows_equal(batch.syntax_hits(index, queries, 5), expected)
