"""Test that large searches shuffle rows in proportion to their input and keep task sizes bounded.

All data is synthetic. In the shared corpus, every word pair occurs in the same number of documents.
"""

import random
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from factatlas import limits
from factatlas.learning import related_terms
from factatlas.operators.documents import COUNTRY_FIELDS
from factatlas.queries import learning
from factatlas.schemas import TABLE_SCHEMAS
from factatlas.search import answers, batch, evaluation
from factatlas.search.facets import facet_counts
from factatlas.search.overlaps import intersect_posting_lists
from factatlas.search.requests import deduplicate_requests
from factatlas.search.similarity import find_similar_documents
from factatlas.session import overridden
from factatlas.sources.index_files import read_index, write_index
from factatlas.sources.store import Store
from factatlas.streaming.requests import start_replies_stream
from tests.support.build import make_df, make_request, write_parquet
from tests.support.compare import assert_rows_equal, assert_index_equal, collect_rows
from tests.support.work import counted_work

K = 3
QUERIES_SCHEMA = "query_id BIGINT, query STRING"
WORDS = [f"w{n}" for n in range(40)]
PAIRS = list(combinations(WORDS, 2))
DISJOINT_PAIRS = list(zip(WORDS[::2], WORDS[1::2]))
DOCS_PER_PAIR = 25
TOTAL_POSTINGS = 2 * DOCS_PER_PAIR * len(PAIRS)
# Cost, in rows, of reading one posting list for every word pair.
POSTINGS_OF_ONE_LIST_PER_PAIR = len(PAIRS) * TOTAL_POSTINGS // len(WORDS)


def holders(pair):
    first_doc_id = PAIRS.index(pair) * DOCS_PER_PAIR
    return range(first_doc_id, first_doc_id + DOCS_PER_PAIR)


@pytest.fixture(scope="module")
def index_path(spark, tmp_path_factory):
    texts = [(doc, " ".join(pair)) for pair in PAIRS for doc in holders(pair)]
    facts = {
        field: F.format_string("c%d", F.col("doc_id") % 5)
        for field in COUNTRY_FIELDS[:-1]
    }
    docs = make_df(spark, texts, "doc_id BIGINT, content STRING").withColumns(facts)
    path = str(tmp_path_factory.mktemp("pairs") / "index")
    write_index(docs, path, ["content"])
    return path


@pytest.fixture(scope="module")
def index(spark, index_path):
    return read_index(spark, index_path)


@pytest.fixture
def shared_lists(spark):
    with overridden(spark, {limits.DIRECT_PAIRS.setting: 0}):
        yield


@pytest.mark.usefixtures("shared_lists")
def test_similar_documents_avoid_posting_list_scan_per_term_pair(spark, index):
    with counted_work(spark) as metrics:
        actual = collect_rows(
            find_similar_documents(index, k=1), "doc_id", "similar_doc_id"
        )
    doc_groups = map(holders, PAIRS)
    assert_rows_equal(
        actual, [(doc, docs[doc == docs[0]]) for docs in doc_groups for doc in docs]
    )
    assert metrics.shuffled < POSTINGS_OF_ONE_LIST_PER_PAIR


def test_posting_list_intersection_is_complete_for_any_number_of_terms_per_document(
    spark,
):
    rng = random.Random(4)
    doc_terms = {doc: rng.sample(WORDS[:12], rng.randint(1, 9)) for doc in range(60)}
    term_pairs = rng.sample(list(product(WORDS[:12], repeat=2)), 50)
    entries = [
        (term, doc, terms.index(term))
        for doc, terms in doc_terms.items()
        for term in terms
    ]
    postings = make_df(spark, entries, "term STRING, doc_id BIGINT, impact INT")
    pairs = make_df(spark, term_pairs * 2, "term STRING, other_term STRING")
    with overridden(spark, {limits.PAIRED_LISTS.setting: 4}):
        actual = intersect_posting_lists(postings, pairs, ["term"]).join(
            pairs, pairs.columns, "left_semi"
        )
    assert_rows_equal(
        actual.select("term", "other_term", "doc_id", "impact"),
        [
            (a, b, doc, x.index(a))
            for a, b in term_pairs
            for doc, x in doc_terms.items()
            if {a, b} <= set(x)
        ],
    )


def test_related_terms_aggregate_within_tiles_and_break_ties_across_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(related_terms, "WANTED_PER_TILE", 60)
    terms = [f"coin{n:04}" for n in range(2000)]
    corpus = make_df(spark, [(f"pay {term}",) for term in terms], "text STRING")
    vectors = related_terms.build_term_vectors(corpus, "text")
    query_terms = make_df(spark, zip([*terms[:100], "nowhere", None]), "term STRING")
    with overridden(spark, {limits.TILE_ENTRIES.setting: 700}), counted_work(
        spark
    ) as metrics:
        actual = collect_rows(related_terms.find_related_terms(vectors, query_terms, K))
    neighbors = {
        term: [x for x in terms[: K + 1] if x != term][:K] for term in terms[:100]
    }
    assert_rows_equal(
        actual,
        [(a, b, 0.5, 1, n) for a in neighbors for n, b in enumerate(neighbors[a], 1)],
    )
    assert metrics.shuffled < 10 * len(terms)
    assert related_terms.find_related_terms(vectors, query_terms.limit(0)).isEmpty()


def test_query_expansion_does_not_shuffle_term_pairs(spark, tmp_path):
    terms = [f"coin{n:04}" for n in range(2000)]
    pages = [
        (n, "Page", 0, None, {"text": {"_value": f"pay {x}"}})
        for n, x in enumerate(terms)
    ]
    searches = list(enumerate(terms))[-200:]
    write_parquet(tmp_path / "wiki_pages.parquet", pages, TABLE_SCHEMAS["wiki_pages"])
    write_parquet(
        tmp_path / "saved_searches.parquet", searches, TABLE_SCHEMAS["saved_searches"]
    )
    with counted_work(spark) as metrics:
        hits = learning.search_with_related_terms(spark, str(tmp_path))
        actual = collect_rows(hits, "search_id", "rank", "doc_id")
    assert_rows_equal(
        actual, [(n, *hit) for n, _ in searches for hit in enumerate([n, 0, 1, 2], 1)]
    )
    assert metrics.shuffled < len(searches) * len(terms) / 4


def test_tuning_does_not_shuffle_all_postings_for_every_setting(spark, index):
    rows = [(" ".join(pair), holders(pair)[2], 3, "train") for pair in DISJOINT_PAIRS]
    rows.append(("w0", 6, 3, "test"))
    judgments = make_df(
        spark, rows, "query_text STRING, page_id BIGINT, grade INT, fold STRING"
    )
    with counted_work(spark) as metrics:
        actual = collect_rows(
            evaluation.tune_parameters(index, judgments), "train_ndcg", "test_ndcg"
        )
    assert_rows_equal(actual, [(0.5, 0.333333)] * 12)
    assert metrics.shuffled < 6 * TOTAL_POSTINGS


def test_nested_group_scoring_has_bounded_task_size(spark, index):
    queries = [f"({a} OR nowhere) AND {b}" for a, b in DISJOINT_PAIRS]
    with overridden(spark, {limits.TASK_ROWS.setting: 4000}), counted_work(
        spark
    ) as metrics:
        hits = batch.grouped_hits(
            index, make_df(spark, enumerate(queries), QUERIES_SCHEMA), K
        )
        actual = collect_rows(hits, "query_id", "doc_id")
    assert_rows_equal(
        actual,
        [(n, doc) for n, x in enumerate(DISJOINT_PAIRS) for doc in holders(x)[:K]],
    )
    assert metrics.most_in_a_task < 8000


def make_pair_requests(pairs, template="-cap {} {}"):
    return [make_request(n, template.format(*pair)) for n, pair in enumerate(pairs)]


def expected_top_answers(pairs):
    return [
        (n, doc, f"c{doc % 5}")
        for n, pair in enumerate(pairs)
        for doc in holders(pair)[:K]
    ]


def test_mixed_syntax_scoring_has_bounded_task_size(spark, index):
    rows = make_pair_requests(DISJOINT_PAIRS, "-cap +({}^2 nowhere) +content:{}")
    requests = deduplicate_requests(
        make_df(spark, rows, TABLE_SCHEMAS["search_requests"])
    )
    with overridden(spark, {limits.TASK_ROWS.setting: 4000}), counted_work(
        spark
    ) as metrics:
        results = answers.answer_any_syntax(index, requests, K)
        actual = collect_rows(results, "request_id", "doc_id", "answer")
    assert_rows_equal(actual, expected_top_answers(DISJOINT_PAIRS))
    assert metrics.most_in_a_task < 8000


@pytest.mark.usefixtures("shared_lists")
def test_batch_search_avoids_posting_list_scan_per_query(spark, index):
    requests = deduplicate_requests(
        make_df(spark, make_pair_requests(PAIRS), TABLE_SCHEMAS["search_requests"])
    )
    with counted_work(spark) as metrics:
        actual = collect_rows(
            answers.search_batch(index, requests, K), "request_id", "doc_id", "answer"
        )
    assert_rows_equal(actual, expected_top_answers(PAIRS))
    assert metrics.shuffled < POSTINGS_OF_ONE_LIST_PER_PAIR


def test_facets_count_common_term_once_across_queries(spark, index):
    queries = make_df(spark, enumerate(map(" ".join, PAIRS)), QUERIES_SCHEMA)
    with counted_work(spark) as metrics:
        actual = collect_rows(facet_counts(index, queries))
    total = 2 * TOTAL_POSTINGS // len(WORDS) - DOCS_PER_PAIR
    groups = product(range(len(PAIRS)), range(5))
    assert_rows_equal(
        actual, [(n, value + 1, f"c{value}", total // 5, total) for n, value in groups]
    )
    assert metrics.shuffled < POSTINGS_OF_ONE_LIST_PER_PAIR


def test_indexing_bounds_postings_sorted_per_task(spark, index, tmp_path):
    with overridden(spark, {limits.INVERTED_BYTES.setting: 16_000}):
        write_index(index.docs, str(tmp_path), ["content"])
    rebuilt = read_index(spark, str(tmp_path))
    counts_per_file = collect_rows(
        rebuilt.postings.groupBy(F.input_file_name()).count(), "count"
    )
    assert max(counts_per_file)[0] < TOTAL_POSTINGS / 4
    assert_index_equal(rebuilt, index)


@pytest.mark.usefixtures("shared_lists")
def test_replies_stream_avoids_posting_list_scan_per_query(spark, index_path, tmp_path):
    schema = TABLE_SCHEMAS["search_requests"]
    path = str(tmp_path / "replies")
    write_parquet(tmp_path / "feed" / "0.parquet", make_pair_requests(PAIRS), schema)
    request_stream = spark.readStream.schema(schema).parquet(str(tmp_path / "feed"))
    with counted_work(spark) as metrics:
        start_replies_stream(request_stream, index_path, path).awaitTermination()
    replies = (
        Store(spark, path).read("replies").select("request_id", "hit_count", "doc_id")
    )
    assert_rows_equal(
        replies, [(n, 150, holders(pair)[0]) for n, pair in enumerate(PAIRS)]
    )
    assert metrics.shuffled < POSTINGS_OF_ONE_LIST_PER_PAIR


@pytest.mark.usefixtures("shared_lists")
def test_hit_counts_avoid_posting_list_scan_per_query(spark, index):
    requests = deduplicate_requests(
        make_df(spark, make_pair_requests(PAIRS), TABLE_SCHEMAS["search_requests"])
    )
    with counted_work(spark) as metrics:
        actual = collect_rows(
            answers.summarize_replies(index, requests), "hit_count", "shown_count"
        )
    assert_rows_equal(actual, [(150, 150)] * len(PAIRS))
    assert metrics.shuffled < POSTINGS_OF_ONE_LIST_PER_PAIR
