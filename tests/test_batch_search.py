"""Test batches of random queries against a brute-force search, with small- and large-data plans.

Each case pairs a query string with its expected hits, so the tests need no parser of their own.
"""

import random
import re
from collections import Counter

import pytest

from factatlas.operators.index import Index
from factatlas.operators.indexing import build_index
from factatlas.search import batch, estimates
from factatlas.search.facets import facet_counts
from factatlas.search.requests import deduplicate_requests
from tests.support.brute_force import (
    ReferenceField,
    boost_hits,
    combine_boolean_hits,
    rank_hits,
)
from tests.support.build import make_df
from tests.support.compare import assert_rows_equal, collect_rows

K = 6
QUERIES_SCHEMA = "query_id STRING, query STRING"


class SearchCaseGenerator:
    """Generate random queries over a corpus with a few frequent words and many similar ones."""

    def __init__(self, seed):
        self.dice = random.Random(0)
        lengths = (self.dice.randint(1, 11) for _ in range(90))
        random_words = (
            "".join(self.dice.choices("abé", k=length)) for length in lengths
        )
        self.vocabulary = list(dict.fromkeys(random_words))
        self.docs = [
            (
                doc,
                " ".join(self.words(self.dice.randrange(8))),
                self.word() if doc % 7 else None,
            )
            for doc in self.dice.sample(range(1000), 250)
        ]
        self.content = ReferenceField({doc: content for doc, content, _ in self.docs})
        self.capital = ReferenceField({doc: capital for doc, _, capital in self.docs})
        self.dice.seed(seed)

    def words(self, count):
        weights = [1 / rank for rank in range(1, len(self.vocabulary) + 1)]
        return self.dice.choices(self.vocabulary, weights, k=count)

    def word(self):
        return self.words(1)[0]

    def term(self):
        word = self.dice.choice([self.word(), self.word(), self.word(), "nowhere"])
        return word.upper(), self.content.term(word)

    def keyword(self):
        words = self.words(self.dice.randint(1, 9))
        return ", ".join(words), self.content.any_of(words)

    def field(self):
        words = self.words(self.dice.randint(1, 3))
        return f"capital:({' '.join(words)})", self.capital.any_of(words)

    def boosted(self):
        weighted = [(word, self.dice.choice([0, 0.5, 3])) for word in self.words(3)]
        hits = combine_boolean_hits(
            should=[boost_hits(self.content.term(w), weight) for w, weight in weighted]
        )
        return " ".join(f"{word}^{weight}" for word, weight in weighted), hits

    def signed(self, cases):
        signs = [
            self.dice.choice("+-"),
            *self.dice.choices(["+", "-", "", ""], k=len(cases) - 1),
        ]
        text = " ".join(sign + query for sign, (query, _) in zip(signs, cases))
        clause_hits = (
            [hits for s, (_, hits) in zip(signs, cases) if s == op]
            for op in ("+", "", "-")
        )
        return text, combine_boolean_hits(*clause_hits)

    def boolean(self):
        return self.signed([self.term() for _ in range(self.dice.randint(1, 5))])

    def grouped(self, depth=2):
        def make_operand():
            if not depth or self.dice.random() < 0.6:
                return self.term()
            query, hits = self.grouped(depth - 1)
            return f"({query})", hits

        (text, first_hits), *rest = (
            make_operand() for _ in range(self.dice.randint(2, 3))
        )
        operators = self.dice.choices(
            self.dice.choice([["OR"], ["AND", "AND NOT"]]), k=len(rest)
        )
        hits_by_op = {"OR": [], "AND": [], "AND NOT": []}
        for operator, (query, hits) in zip(operators, rest):
            text += f" {operator} {query}"
            hits_by_op[operator].append(hits)
        hits_by_op["OR" if hits_by_op["OR"] else "AND"].append(first_hits)
        return text, combine_boolean_hits(
            hits_by_op["AND"], hits_by_op["OR"], hits_by_op["AND NOT"]
        )

    def phrase(self):
        words = self.words(self.dice.randint(1, 3))
        return f'"{" ".join(words)}"', self.content.phrase(words)

    def near(self):
        words = self.words(self.dice.randint(1, 3))
        slop = self.dice.randrange(5)
        return f'"{" ".join(words)}"~{slop}', self.content.near(words, slop)

    def wildcard(self):
        prefix = self.word()[: self.dice.randint(1, 7)]
        pattern = prefix + self.dice.choice(["*", "?", "*a", "?*é"])
        return pattern, self.content.pattern(
            pattern.replace("?", ".").replace("*", ".*")
        )

    def regex(self):
        templates = [
            "{}.*",
            "{}|{}",
            "({}|{})",
            "{}?b",
            ".*{}",
            "{}{{0,2}}",
            "(?:{})+",
            "{}(a|b)",
        ]
        pattern = self.dice.choice(templates).format(*self.words(2))
        return f"/{pattern}/", self.content.pattern(pattern)

    def fuzzy(self):
        word = self.word()[1:] + "b"
        edits = self.dice.choice(["", "0", "1", "2"])
        return f"{word}~{edits}", self.content.fuzzy(word, int(edits or 2))

    def range(self):
        low = self.dice.choice(self.vocabulary)
        high = self.dice.choice([low, low[:-1] + "z", low[:3] + "é", self.word()])
        opening = self.dice.choice("[{")
        closing = self.dice.choice("]}")
        excluded = {low if opening == "{" else None, high if closing == "}" else None}
        hits = self.content.holding(
            lambda term: low <= term <= high and term not in excluded
        )
        return f"{opening}{low} TO {high}{closing}", hits

    def open_range(self):
        bound = self.word()
        if self.dice.random() < 0.5:
            return f"capital:[* TO {bound}]", self.capital.holding(
                lambda term: term <= bound
            )
        return f"capital:{{{bound} TO *]", self.capital.holding(
            lambda term: term > bound
        )

    def all_except(self):
        words = self.dice.choice([self.words(self.dice.randrange(4)), self.vocabulary])
        hits = combine_boolean_hits(
            [self.content.everything()], [], [self.content.any_of(words)]
        )
        return " -".join(["*:*", *words]), hits

    def everything(self):
        return "*:*", self.content.everything()

    def syntax(self, depth=2):
        simple = [self.term, self.term, self.field, self.phrase, self.near, self.fuzzy]
        constant_score = [
            self.wildcard,
            self.regex,
            self.range,
            self.open_range,
            self.everything,
        ]
        if not depth or self.dice.random() < 0.4:
            return self.dice.choice(simple + constant_score)()
        query, hits = self.signed(
            [self.syntax(depth - 1) for _ in range(self.dice.randint(1, 3))]
        )
        return f"({query})^2", boost_hits(hits, 2)

    def of(self, query_type):
        return dict(getattr(self, query_type)() for _ in range(150))


@pytest.fixture(scope="module")
def index(spark):
    docs = make_df(
        spark,
        SearchCaseGenerator(0).docs,
        "doc_id BIGINT, content STRING, capital STRING",
    )
    return build_index(docs, ["content", "capital"])


def build_test_index(spark, texts):
    return build_index(
        make_df(spark, texts.items(), "doc_id BIGINT, content STRING"), ["content"]
    )


def make_queries_df(spark, cases):
    return make_df(spark, zip(cases, cases), QUERIES_SCHEMA)


def assert_search_results(search_fn, index, cases):
    actual = search_fn(index, make_queries_df(index.spark, cases), K)
    expected = [
        (query, *hit) for query, hits in cases.items() for hit in rank_hits(hits, K)
    ]
    assert expected
    assert_rows_equal(actual.select("query_id", "rank", "doc_id", "score"), expected)


QUERY_TYPES = (
    *("keyword", "field", "boosted", "boolean", "grouped", "phrase", "near"),
    *("wildcard", "regex", "fuzzy", "range", "all_except", "syntax"),
)


@pytest.mark.usefixtures("either_plans")
@pytest.mark.parametrize("form", QUERY_TYPES)
def test_top_hits_match_brute_force(index, form):
    assert_search_results(
        getattr(batch, f"{form}_hits"), index, SearchCaseGenerator(form).of(form)
    )


def test_deeply_nested_groups_match_and_unsupported_syntax_returns_no_hits(index):
    generator = SearchCaseGenerator("deep")
    first, second = generator.vocabulary[:2]
    query, hits = first, generator.content.term(first)
    for level, word in enumerate(generator.vocabulary[2:22]):
        operand = f"({query})" if level else query
        word_hits = generator.content.term(word)
        if level % 2:
            query = f"{word} OR {operand}"
            hits = combine_boolean_hits(should=[hits, word_hits])
        else:
            query = f"{operand} AND NOT {word}"
            hits = combine_boolean_hits([hits], [], [word_hits])
    templates = [
        "{0} AND {1} OR {0}",
        "({0} OR {1})",
        "({0}) OR {1}",
        "({0} OR {1}",
        "{0} OR NOT {1}",
    ]
    unsupported = {template.format(first, second): {} for template in templates}
    assert_search_results(batch.grouped_hits, index, {query: hits, **unsupported})


@pytest.mark.usefixtures("large_data_plans")
def test_rare_excluded_term_filters_out_top_hits_of_common_term(spark):
    texts = {
        doc: "common rare" if doc < 3 else "common other filler" for doc in range(30)
    }
    reference = ReferenceField(texts)
    hits = combine_boolean_hits(
        should=[reference.term("common")], must_not=[reference.term("rare")]
    )
    assert_search_results(
        batch.boolean_hits, build_test_index(spark, texts), {"common -rare": hits}
    )


def test_required_multi_term_clause_counts_once(spark):
    texts = {1: "port mira", 2: "port crown", 3: "port mira crown", 4: "crown"}
    reference = ReferenceField(texts)
    hits = combine_boolean_hits(
        must=[reference.any_of(["port", "mira"]), reference.term("crown")]
    )
    assert_search_results(
        batch.syntax_hits, build_test_index(spark, texts), {"+port-mira +crown": hits}
    )


@pytest.mark.usefixtures("either_plans")
def test_pattern_matches_are_truncated_only_for_standalone_patterns(spark):
    texts = {doc: "port crown" if doc > 2 * K else "port" for doc in range(3 * K)}
    reference = ReferenceField(texts)
    port_hits = reference.pattern("po.*")
    crown_hits = reference.term("crown")
    patterns = ("po*", "/.o.t/", "[p TO q]")
    expected = dict.fromkeys(patterns, port_hits) | {
        "unindexed:port~ crown": crown_hits
    }
    expected |= {
        f"+{pattern} +crown": combine_boolean_hits(must=[port_hits, crown_hits])
        for pattern in patterns
    }
    assert_search_results(batch.syntax_hits, build_test_index(spark, texts), expected)


def test_fuzzy_expansion_is_limited_to_fifty_closest_terms(spark):
    texts = {doc: f"w{doc}" for doc in range(200, 0, -1)}
    actual = batch.fuzzy_hits(
        build_test_index(spark, texts), make_queries_df(spark, ["w19~"]), k=200
    )
    expected = rank_hits(ReferenceField(texts).fuzzy("w19", 2), 200)
    assert len(expected) == 50
    assert_rows_equal(actual.select("rank", "doc_id", "score"), expected)


@pytest.mark.usefixtures("either_plans")
def test_regex_prefilter_keeps_all_matching_terms(spark):
    texts = dict(enumerate("land island lands inlander lan l an isle a.b".split()))
    reference = ReferenceField(texts)
    patterns = [
        ".*land",
        ".+lan.+",
        "i.*d",
        "lands?",
        "l?an",
        "[a-l]an.{0,2}",
        "l.*",
        "inlander.*",
    ]
    patterns += [
        ".*",
        "(.*d|l)",
        ".*(nd|le)",
        "(?i)LAND",
        r"a\.b",
        "[^l]*an.*",
        "la{1}n",
        "l|",
    ]
    expected = {f"/{pattern}/": reference.pattern(pattern) for pattern in patterns}
    expected |= {
        r"/\Qa.b/": {8: 1.0},
        "/(?x) isle # note/": {7: 1.0},
        "/l)|(l/": {},
        "/[l/": {},
    }
    assert_search_results(batch.regex_hits, build_test_index(spark, texts), expected)


def test_large_slop_spans_entire_document(spark):
    texts = {1: "b " + "x " * 300 + "a", 2: "a", 3: "a a"}
    reference, slop = ReferenceField(texts), 10**12
    expected = {
        f'"{words}"~{slop}': reference.near(words.split(), slop)
        for words in ("a b", "a a")
    }
    assert_search_results(batch.near_hits, build_test_index(spark, texts), expected)


def test_all_except_scans_beyond_first_documents(spark):
    texts = {doc: "common" if doc % 100 else "rare" for doc in range(1, 400)}
    index = build_test_index(spark, texts)
    assert_search_results(
        batch.all_except_hits, index, {"*:* -common": {100: 1.0, 200: 1.0, 300: 1.0}}
    )


@pytest.mark.parametrize("form", ["range", "regex"])
def test_longer_prefixes_for_large_index_return_same_hits(index, monkeypatch, form):
    monkeypatch.setattr(Index, "selective_length", 9)
    assert_search_results(
        getattr(batch, f"{form}_hits"), index, SearchCaseGenerator(form).of(form)
    )


@pytest.mark.usefixtures("either_plans")
def test_facets_count_every_match_once(index):
    generator = SearchCaseGenerator("facets")
    queries = generator.of("keyword")
    capitals = {doc: capital for doc, _, capital in generator.docs}
    expected = []
    for query, hits in queries.items():
        counts = Counter(capitals[doc] for doc in hits if capitals[doc])
        top_counts = sorted(counts.items(), key=lambda count: (-count[1], count[0]))[:3]
        expected += [
            (query, rank, *count, len(hits)) for rank, count in enumerate(top_counts, 1)
        ]
    assert_rows_equal(
        facet_counts(index, make_queries_df(index.spark, queries), "capital", k=3),
        expected,
    )


@pytest.mark.parametrize("quality", [0.9, 1.0])
def test_approximate_top_hits_meet_quality_bound(index, quality):
    queries = SearchCaseGenerator("nearly").of("keyword")
    actual = estimates.nearly_best_hits(
        index, make_queries_df(index.spark, queries), K, quality=quality
    )
    rows = collect_rows(actual, "query_id", "rank", "doc_id", "score")
    assert len(rows) == sum(min(len(hits), K) for hits in queries.values())
    for query, rank, doc, score in rows:
        assert score == pytest.approx(queries[query][doc], abs=1e-6)
        assert score >= quality * rank_hits(queries[query], K)[rank - 1][2]


def test_estimated_total_hits_are_within_tolerance(spark):
    texts = {
        doc: f"all half{doc % 2} tenth{doc % 10} only{doc}" for doc in range(20_000)
    }
    index = build_test_index(spark, texts)
    totals = {
        "half0 tenth1": 12_000,
        "half0 tenth2 half0": 10_000,
        "only1 only2 no": 2,
        "no": 0,
    }
    lines = enumerate(f"-cap {query}" for query in totals)
    requests = deduplicate_requests(
        make_df(spark, lines, "request_id BIGINT, input_line STRING")
    )
    actual = sorted(collect_rows(estimates.estimate_total_hits(index, requests)))
    for (query, total), (_, known_term_count, estimate) in zip(
        totals.items(), actual, strict=True
    ):
        assert known_term_count == len(set(re.findall(r"\w+\d", query)))
        assert estimate == pytest.approx(total, rel=0.05)
