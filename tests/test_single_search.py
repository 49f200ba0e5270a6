"""Single-query search over five documents with known scores."""

import pytest

from factatlas.operators.indexing import build_index
from factatlas.search import single
from tests.support.build import make_df
from tests.support.compare import collect_rows, collect_column

DOCS = [
    (1, "Alder Port Mira Euro", "Port Mira"),
    (2, "Birch Mira Port Crown Crown", "Mira Port"),
    (3, "Cedar Portland Euro Crown French language", "Portland"),
    (4, "Dogwood Peso", None),
    (5, "", "Euro"),
]


@pytest.fixture(scope="module")
def index(spark):
    docs_df = make_df(spark, DOCS, "doc_id BIGINT, content STRING, capital STRING")
    return build_index(docs_df, ["content", "capital"])


def ids(hits_df):
    return collect_column(single.top_hits(hits_df), "doc_id")


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        ("euro", [(1, 0.322836), (3, 0.269645)]),
        ("EURO, crown", [(3, 0.539291), (2, 0.412732), (1, 0.322836)]),
        ("euro euro", [(1, 0.645671), (3, 0.539291)]),
        ("nowhere", []),
        ("?!", []),
    ],
)
def test_term_search_scores_with_bm25(index, query, expected):
    top_hits_df = single.top_hits(single.search_terms(index, query))
    assert collect_rows(top_hits_df) == [
        (n, *hit, len(expected)) for n, hit in enumerate(expected, 1)
    ]


def test_field_search_matches_only_the_given_field(index):
    assert ids(single.search_field(index, "capital", "euro")) == [5]
    assert ids(single.search_field(index, "unknown", "euro")) == []


def test_boolean_queries_combine_and_nest(index):
    euro, crown, peso = (
        single.search_terms(index, term) for term in ("euro", "crown", "peso")
    )
    euro_and_crown = single.search_boolean(must=[euro, crown])
    assert ids(euro_and_crown) == [3]
    assert ids(single.search_boolean(must=[euro], must_not=[crown])) == [1]
    assert ids(single.search_boolean(must=[euro], should=[crown, peso])) == [3, 1]
    assert ids(single.search_boolean(must_not=[euro])) == []
    assert ids(single.search_boolean(should=[single.boost_hits(euro, 2), crown])) == [
        3,
        1,
        2,
    ]
    assert ids(single.search_boolean(should=[euro_and_crown, peso])) == [4, 3]
    assert ids(single.search_boolean([single.search_all(index)], must_not=[euro])) == [
        2,
        4,
        5,
    ]


def test_transposed_terms_require_slop_of_two(index):
    assert ids(single.search_phrase(index, "content", "port mira")) == [1]
    assert ids(single.search_near(index, "content", "port mira", slop=1)) == [1]
    assert ids(single.search_near(index, "content", "port mira", slop=2)) == [1, 2]


def test_wildcard_and_regex_queries_match_terms(index):
    assert ids(single.search_wildcard(index, "content", "PORT*")) == [1, 2, 3]
    assert ids(single.search_wildcard(index, "content", "por?")) == [1, 2]
    assert ids(single.search_regex(index, "content", "p.*o")) == [4]


def test_fuzzy_and_range_queries_match_terms(index):
    assert ids(single.search_fuzzy(index, "content", "Euru", edits=1)) == [1, 3]
    assert ids(single.search_fuzzy(index, "content", "eruo", edits=1)) == []
    assert ids(single.search_range(index, "content", "alder", "birch")) == [1, 2]
    assert ids(
        single.search_range(index, "content", "alder", "cedar", inclusive=False)
    ) == [2]


def test_top_k_breaks_ties_by_lowest_id_and_caps_hit_count(index):
    top_hits_df = single.top_hits(single.search_all(index), k=2)
    assert collect_rows(top_hits_df, "rank", "doc_id") == [(1, 1), (2, 2)]
    assert collect_rows(single.count_hits(top_hits_df)) == [(2,)]


def test_rejects_invalid_arguments(index):
    with pytest.raises(ValueError, match="must start with"):
        single.search_wildcard(index, "content", "*ort")
    with pytest.raises(ValueError, match="edits"):
        single.search_fuzzy(index, "content", "euro", edits=3)
    with pytest.raises(ValueError, match="at least one clause"):
        single.search_boolean()
