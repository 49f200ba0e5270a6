"""Tests that models are accurate on held-out data and that it never leaks into training."""

import math
import random
import statistics
from itertools import pairwise

import numpy as np
import pytest

from factatlas.learning import gdp, page_classifier, peers, ranker, related_terms
from factatlas.operators.documents import country_documents
from factatlas.operators.indexing import build_index
from factatlas.queries import learning
from factatlas.schemas import RECORDS_SCHEMA, TABLE_SCHEMAS
from factatlas.search.batch import keyword_terms
from tests.support import brute_force
from tests.support.build import make_df, infobox, write_parquet
from tests.support.compare import assert_rows_equal, collect_rows, collect_column

ARTICLES_SCHEMA = "page_id BIGINT, title STRING, wikitext STRING"


@pytest.fixture(scope="module")
def tables(data_dir):
    return str(data_dir / "sf0.1")


@pytest.mark.slow
def test_page_classifier_matches_or_outperforms_rule_baseline(spark, tables):
    f1 = dict(
        collect_rows(learning.page_classifier_report(spark, tables), "method", "f1")
    )
    assert f1["model"] >= max(0.9, f1["rules"])


def test_held_out_labels_do_not_leak_into_classifier(spark, tmp_path):
    pages = [(n, "Page", infobox("realm" if n % 2 else "river")) for n in range(40)]
    correct_labels = [(n, n % 2, "train") for n in range(10)]
    # Flipped labels outnumber correct ones, but one test-fold label holds out the whole page.
    flipped_labels = [
        (n, 1 - n % 2, fold)
        for n in range(10, 36)
        for fold in ("train", "train", "test")
    ]
    labels = make_df(
        spark,
        [*correct_labels, *flipped_labels, (36, None, "test")],
        TABLE_SCHEMAS["page_labels"],
    )
    result = page_classifier.classify_pages(
        make_df(spark, pages, ARTICLES_SCHEMA), labels, str(tmp_path)
    )
    folds = ["train"] * 10 + ["test"] * 26 + ["unlabelled"] * 4
    assert_rows_equal(
        result.predictions.select("page_id", "fold", "predicted"),
        [(n, fold, n % 2 == 1) for n, fold in enumerate(folds)],
    )
    assert (tmp_path / "model").is_dir()


def test_single_class_training_set_gives_constant_probability(spark, tmp_path):
    pages = make_df(spark, [(1, "A", "a"), (2, "B", infobox())], ARTICLES_SCHEMA)
    labels = make_df(
        spark, [(1, 1, "train"), (2, 0, "test")], TABLE_SCHEMAS["page_labels"]
    )
    result = page_classifier.classify_pages(pages, labels, str(tmp_path))
    assert collect_column(result.predictions, "probability") == [1.0, 1.0]


@pytest.mark.slow
def test_ranker_outperforms_bm25(spark, tables):
    ((num_queries, model_score, bm25_score),) = collect_rows(
        learning.ranker_report(spark, tables)
    )
    assert num_queries >= 80
    assert model_score >= bm25_score + 0.05


def test_held_out_judgments_do_not_leak_into_ranker(spark, tmp_path):
    records = [
        {
            "page_id": n,
            "title": f"Land {n}",
            "currency": "Euro Peso",
            "population": 10.0**n,
        }
        for n in range(4)
    ]
    index = build_index(
        country_documents(make_df(spark, records, RECORDS_SCHEMA)), ["content"]
    )
    train_rows = [("euro", n, n, "train") for n in range(4)]
    held_out_rows = [
        (query, n, 3 - n, "train") for query in ("peso", "Peso") for n in range(4)
    ]
    test_rows = [("peso", 0, None, "test"), ("Peso", 99, 3, "test")]
    judgments = make_df(
        spark,
        train_rows + held_out_rows + test_rows,
        TABLE_SCHEMAS["relevance_judgments"],
    )
    result = ranker.rerank_test_queries(index, judgments, str(tmp_path))
    assert_rows_equal(
        result.predictions.select("query_text", "doc_id", "rank"),
        [(query, n, 4 - n) for query in ("peso", "Peso") for n in range(4)],
    )


@pytest.mark.slow
def test_predicted_gdp_is_close_to_actual(spark, tables):
    pairs = collect_rows(
        learning.impute_gdp(spark, tables).dropna(), "predicted_gdp", "gdp"
    )
    assert len(pairs) >= 5000
    assert (
        statistics.median(
            abs(math.log(predicted / actual)) for predicted, actual in pairs
        )
        <= 0.4
    )


def test_country_gdp_does_not_leak_into_its_own_prediction(spark):
    def predict(first_gdp):
        rows = [
            {
                "page_id": n,
                "title": str(n),
                "population": 1000.0,
                "currency": "Euro",
                "gdp": value,
            }
            for n, value in enumerate([first_gdp, math.nan, *[5e6] * 30])
        ]
        return sorted(
            collect_rows(gdp.predict_gdp(make_df(spark, rows, RECORDS_SCHEMA)))
        )

    baseline, inflated = predict(5e6), predict(5e7)
    assert baseline[0][3] == pytest.approx(inflated[0][3], rel=1e-12)
    assert baseline[1] == (1, None, True, pytest.approx(5e6), pytest.approx(5e6))


@pytest.mark.slow
def test_peer_groups_have_low_within_cluster_variance(spark, tables):
    rows = np.array(collect_rows(learning.cluster_countries(spark, tables)))
    points = rows[:, 1:4]
    clusters = rows[:, 4].astype(int)
    distances = rows[:, 5]
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(8)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert points.mean(axis=0) == pytest.approx(0, abs=1e-9)
    assert points.std(axis=0) == pytest.approx(1)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(rows)), clusters]
    )
    assert (centroid_distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert (distances**2).mean() <= 0.5


def test_identical_countries_have_zero_z_scores(spark):
    rows = [(n, str(n), None, None, 0.1, 0.7, 3.3) for n in range(7)]
    groups = peers.peer_groups(make_df(spark, rows, RECORDS_SCHEMA))
    assert set(collect_rows(groups, *peers.Z_COLUMNS, "distance")) == {(0, 0, 0, 0)}


@pytest.mark.usefixtures("either_plans")
def test_cosine_similarities_match_dense_matrix_reference(spark):
    rng, vocab_size = random.Random(10), 12
    texts = [
        rng.choices(range(vocab_size), range(vocab_size, 0, -1), k=rng.randrange(9))
        for _ in range(150)
    ]
    bigram_counts = np.zeros((vocab_size, vocab_size))
    for pair in (pair for words in texts for pair in pairwise(words)):
        bigram_counts[pair] += 1
    counts = np.hstack([bigram_counts, bigram_counts.T])
    smoothed_counts = counts.sum(axis=0) ** related_terms.CONTEXT_SMOOTHING
    lift = (
        counts
        / counts.sum(axis=1, keepdims=True)
        / (smoothed_counts / smoothed_counts.sum())
    )
    weights = np.log(np.maximum(lift, 1)) * counts / (counts + 1)
    weights /= np.linalg.norm(weights, axis=1, keepdims=True)
    expected = [
        (
            f"w{a}",
            f"w{b}",
            round(float(x @ y * shared_contexts / (shared_contexts + 1)), 6),
        )
        for a, x in enumerate(weights[:5])
        for b, y in enumerate(weights)
        if a != b and (shared_contexts := np.count_nonzero(x * y))
    ]
    assert expected

    corpus = make_df(
        spark, [(" ".join(f"w{n}" for n in words),) for words in texts], "text STRING"
    )
    query_terms = make_df(spark, [(f"w{n}",) for n in range(5)], "term STRING")
    actual = related_terms.find_related_terms(
        related_terms.build_term_vectors(corpus, "text"), query_terms, k=vocab_size
    )
    assert_rows_equal(actual.select("term", "related_term", "similarity"), expected)


def test_query_expansion_adds_terms_with_similar_contexts(spark):
    rng = random.Random(9)
    words_by_template = {
        "pay one {} today": ["euro", "peso", "crown"],
        "the wide {} flows": ["river", "creek"],
    }
    texts = [
        template.format(rng.choice(words))
        for template, words in words_by_template.items()
        for _ in range(30)
    ]
    corpus = make_df(spark, zip([*texts, "", None]), "text STRING")
    vectors = related_terms.build_term_vectors(corpus, "text")
    queries = make_df(
        spark, [(1, "Euro peso"), (2, "river nowhere")], "query_id INT, query STRING"
    )
    terms = keyword_terms(queries)
    expanded_terms = related_terms.expand_query_terms(
        terms, related_terms.find_related_terms(vectors, terms)
    )
    # Words from the same template share two contexts, giving a shrinkage factor of 2/3.
    assert_rows_equal(
        expanded_terms.select("query_id", "term", "boost"),
        [
            *[(1, "euro", 1.0), (1, "peso", 1.0), (1, "crown", 0.5 * 0.666667)],
            *[(2, "river", 1.0), (2, "nowhere", 1.0), (2, "creek", 0.5 * 0.666667)],
        ],
    )


def test_expanded_query_matches_articles_without_original_term(spark, tmp_path):
    currencies = enumerate(["euro", "peso"])
    texts = {n: f"pay one {currency} today" for n, currency in currencies} | {
        4: "",
        5: "pay no more",
    }
    pages = [
        (n, "Page", 0, None, {"text": {"_value": text}}) for n, text in texts.items()
    ]
    write_parquet(
        tmp_path / "wiki_pages.parquet", pages * 2, TABLE_SCHEMAS["wiki_pages"]
    )
    searches = [(1, "Euro"), (2, None)]
    write_parquet(
        tmp_path / "saved_searches.parquet", searches, TABLE_SCHEMAS["saved_searches"]
    )

    reference = brute_force.ReferenceField(texts)
    # The context bigrams occur only once each, but still contribute to the similarity.
    related_hits = brute_force.boost_hits(
        reference.term("peso"), related_terms.EXPANSION_TERM_WEIGHT * 0.666667
    )
    assert_rows_equal(
        learning.search_with_related_terms(spark, str(tmp_path)).select(
            "rank", "doc_id", "score"
        ),
        brute_force.rank_hits(
            brute_force.combine_boolean_hits(
                should=[reference.term("euro"), related_hits]
            ),
            150,
        ),
    )
