"""Tests for URL rules, word segmentation and naive Bayes classification. All hosts are fictitious."""

import math
import random
from collections import Counter
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from factatlas.llm import url_filter
from factatlas.llm.queries import URL_RULES
from factatlas.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    count_words,
    classify_urls,
    segment_names,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support.compare import assert_rows_equal, collect_rows


def pages(spark, rows):
    return spark.createDataFrame(list(rows), "page_id BIGINT, url STRING")


@pytest.fixture(scope="module")
def words(spark):
    text = "Free casino bets, city library, garden tips: a cas in o."
    return count_words(spark.createDataFrame([(text,), (None,)], "text STRING"))


def test_viterbi_finds_minimum_cost_segmentation(spark):
    rng = random.Random(1)
    vocabulary = ("".join(rng.choices("abé", k=rng.randint(1, 4))) for _ in range(25))
    counts = {word: rng.randint(1, 99) for word in vocabulary}
    names = {"".join(rng.choices("abéx", k=rng.randint(1, 9))) for _ in range(150)}

    def word_cost(word):
        unknown_cost = url_filter.UNKNOWN_LETTER_COST * len(word)
        return -math.log(counts[word]) if word in counts else unknown_cost

    def segmentation_cost(segments):
        return sum(map(word_cost, segments)) + len(segments) * math.log(
            sum(counts.values()) + 2
        )

    def iter_segmentations(name):
        for split_mask in product([False, True], repeat=len(name) - 1):
            boundaries = [
                0,
                *(i + 1 for i, is_split in enumerate(split_mask) if is_split),
                len(name),
            ]
            yield [name[start:end] for start, end in pairwise(boundaries)]

    segmented_df = segment_names(
        spark.createDataFrame([(name,) for name in names], "name STRING"),
        spark.createDataFrame(list(counts.items()), "word STRING, count BIGINT"),
    )
    assert_rows_equal(
        [
            ("".join(segments), segmentation_cost(segments))
            for _, segments in collect_rows(segmented_df)
        ],
        [
            (name, min(map(segmentation_cost, iter_segmentations(name))))
            for name in names
        ],
    )


def test_block_score_matches_naive_bayes_over_segmented_words(spark, words):
    examples_df = spark.createDataFrame(
        [
            ("x://freecasino", BLOCK),
            ("x://casinobets/free", BLOCK),
            ("x://citylibrary", ALLOW),
        ],
        "url STRING, verdict STRING",
    )
    pages_df = pages(
        spark, enumerate(["x://betscasinocasino", "x://librarytips/free", "x://garden"])
    )
    # The vocabulary size is six; the blocked URLs have five tokens and the allowed URL has two.
    prior = 3 / 2
    ratio_once = (2 / 11) / (1 / 8)
    ratio_twice = (3 / 11) / (1 / 8)
    ratio_never = (1 / 11) / (2 / 8)
    odds = [
        prior * ratio_once * ratio_twice**2,
        prior * ratio_never * ratio_once,
        prior,
    ]
    assert_rows_equal(
        classify_urls(pages_df, [], words, examples_df).select(
            "page_id", "verdict", "block_score"
        ),
        zip(range(3), [BLOCK, ALLOW, ALLOW], (x / (1 + x) for x in odds)),
    )


def test_rule_matching_handles_edge_case_urls(spark, words):
    long_path = "a" * 100_000 + "/ab" * 300_000
    www_rule = "www.example.com/en/"
    expected = {
        "X://WWW.Example.COM/en/A?x=/#y": ("www.example.com", "/en/A", www_rule, ALLOW),
        "http://m.www.example.com/en/": ("m.www.example.com", "/en/", www_rule, ALLOW),
        "http://example.com/en/1#top": (
            "example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        "http://myexample.com/en/1": ("myexample.com", "/en/1", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://É.net/fr/x://y": ("É.net", "/fr/x://y", "net/fr/", BLOCK),
        f"http://net/es/{long_path}": ("net", f"/es/{long_path}", "net/es/", BLOCK),
        "http://example.com?/en/": ("example.com", "", None, ALLOW),
        "http://example.com:80/": ("example.com:80", "/", None, ALLOW),
        "example.com/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = [(n or None, url) for n, url in enumerate(expected)]
    classified_df = classify_urls(
        with_conflicting_columns(pages(spark, rows * 2)), URL_RULES, words
    )
    assert_rows_equal(
        classified_df.drop("block_score"),
        [(page_id, *expected[url]) for page_id, url in rows],
    )


def test_model_generalizes_to_held_out_hosts_despite_page_count_skew(spark, words):
    keywords = {BLOCK: ["free", "casino", "bets"], ALLOW: ["city", "library", "garden"]}
    hosts = {
        f"{a}{b}.test": verdict
        for verdict in keywords
        for a, b in product(keywords[verdict], repeat=2)
    }
    held_out = [
        "freebets.test",
        "betscasino.test",
        "gardencity.test",
        "citylibrary.test",
    ]
    rules = [
        UrlRule(verdict, host)
        for host, verdict in hosts.items()
        if host not in held_out
    ]
    # Add a large blocked site with a benign name and a conflicting allow rule.
    hosts["citycitygarden.test"] = BLOCK
    rules += [UrlRule(verdict, "citycitygarden.test") for verdict in (BLOCK, ALLOW)]
    urls = [f"x://{host}/" for host in hosts] + [
        f"x://citycitygarden.test/{n}" for n in range(900)
    ]
    classified_df = classify_urls(pages(spark, enumerate(urls)), rules, words)
    assert_rows_equal(classified_df.select("host", "verdict").distinct(), hosts.items())
    assert classified_df.count() == len(urls)


def test_path_blocked_on_some_hosts_does_not_block_other_hosts(spark, words):
    sites = [f"x://city{n}.example.{tld}" for n in range(40) for tld in ("com", "org")]
    urls = [f"{site}/{language}/" for site in sites for language in ("en", "de")]
    unmatched_df = classify_urls(pages(spark, enumerate(urls)), URL_RULES, words).where(
        "rule IS NULL"
    )
    assert unmatched_df.where("block_score > 0.9").count() == 40
    assert_rows_equal(unmatched_df.groupBy("verdict").count(), [(ALLOW, 80)])


def test_model_classifies_unmatched_pages_without_host_level_block_rules(spark, words):
    sites = [
        f"x://{host}"
        for n in range(20)
        for host in (f"casino{n}.net", f"library{n}.com")
    ]
    urls = [
        f"{site}/es/" for site in [*sites, "x://casinobets.org", "x://citylibrary.org"]
    ]
    unmatched_df = classify_urls(pages(spark, enumerate(urls)), URL_RULES, words).where(
        "rule IS NULL"
    )
    expected = [("casinobets.org", BLOCK), ("citylibrary.org", ALLOW)]
    assert_rows_equal(unmatched_df.select("host", "verdict"), expected)


def test_handles_empty_inputs(spark, words):
    assert classify_urls(pages(spark, []), URL_RULES, words).isEmpty()
    classified_df = classify_urls(pages(spark, [(1, "x://garden")]), [], words.limit(0))
    assert_rows_equal(classified_df, [(1, "garden", "", None, ALLOW, 0.5)])


def make_rules_df(spark, rules):
    return spark.createDataFrame(
        list(rules), "verdict STRING, host STRING, path STRING"
    )


def find_longest_matching_rule(rules, host, path):
    matching_rules = [
        rule
        for rule in rules
        if (host == rule.host or host.endswith(f".{rule.host}"))
        and path.startswith(rule.path)
    ]
    return max(
        matching_rules,
        key=lambda x: (len(x.host + x.path), x[0], x.host + x.path),
        default=None,
    )


@pytest.mark.usefixtures("large_data_plans")
@pytest.mark.parametrize("broadcast_bytes", [0, url_filter.BROADCAST_RULE_BYTES])
def test_rules_table_selects_longest_match_with_and_without_broadcast(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(url_filter, "BROADCAST_RULE_BYTES", broadcast_bytes)
    rng = random.Random(2)

    def make_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, "".join(rng.choices(["/", "/é", "/x"], k=rng.randint(0, 3)))

    rules = [
        UrlRule(rng.choice([ALLOW, BLOCK]), *make_host_and_path()) for _ in range(60)
    ]
    urls = [
        (n, *(make_host_and_path() if n % 3 else rules[0][1:])) for n in range(300)
    ] + [(None, "", "")]
    rule_rows = [(*rule[:2], rule.path or None) for rule in rules * 2] + [
        (BLOCK, None, "/")
    ]
    result_df = url_filter.apply_rules(
        spark.createDataFrame(urls * 2, "page_id BIGINT, host STRING, path STRING"),
        make_rules_df(spark, rule_rows).withColumns(
            {"domain": F.lit(1), "start": F.lit(2)}
        ),
    )
    best_rules = [
        find_longest_matching_rule(rules, host, path) for _, host, path in urls
    ]
    expected = [
        (rule.host + rule.path, rule.verdict) if rule else (None, None)
        for rule in best_rules
    ]
    assert_rows_equal(
        result_df.drop("covers_host"), [url + rule for url, rule in zip(urls, expected)]
    )


@pytest.mark.parametrize("verdict", ["deny", None])
def test_rejects_rule_with_invalid_verdict(spark, verdict):
    with pytest.raises(ValueError, match="verdict"):
        url_filter.apply_rules(
            url_filter.split_urls(pages(spark, [])), [UrlRule(verdict, "a.test")]
        )


def test_classification_matches_reference_rules_and_naive_bayes(spark, words):
    rng = random.Random(3)
    keywords = ["free", "casino", "bets", "city", "library", "garden"]
    segments = {a + b: [a, b] for a, b in product(keywords, repeat=2)} | {
        "tips": ["tips"]
    }
    names = sorted(segments.keys() - {"tips"})
    rules = [
        UrlRule(
            BLOCK if "casino" in name else ALLOW,
            f"{name}.tips",
            rng.choice(["", "", "/free"]),
        )
        for name in rng.sample(names, 26)
    ]
    sections = [(rng.choice(names), rng.choice(names)) for _ in range(400)]
    best_rules = {
        (a, b): find_longest_matching_rule(rules, f"{a}.tips", f"/{b}/")
        for a, b in sections
    }

    def tokenize(site, directory):
        host_tokens = [("host", word) for word in [*segments[site], "tips"]]
        return host_tokens + [("path", word) for word in segments[directory]]

    # Each distinct (site, directory) pair is a separate section and counts once in training.
    matched = {section: rule for section, rule in best_rules.items() if rule}
    counts = {verdict: Counter() for verdict in (BLOCK, ALLOW)}
    for section, rule in matched.items():
        counts[rule.verdict].update(tokenize(*section))
    vocabulary = counts[BLOCK] + counts[ALLOW]
    class_counts = Counter(x.verdict for x in matched.values())
    host_blocked = [
        section
        for section, rule in matched.items()
        if rule.verdict == BLOCK and not rule.path
    ]
    blocked_tokens = {
        token
        for section in host_blocked
        for token in tokenize(*section)
        if token[0] == "host"
    }

    def likelihood_ratio(token):
        p_block, p_allow = (
            (x[token] + 1) / (x.total() + len(vocabulary)) for x in counts.values()
        )
        return p_block / p_allow if token in vocabulary else 1

    def classify(section):
        odds = (
            (class_counts[BLOCK] + 1)
            / (class_counts[ALLOW] + 1)
            * math.prod(map(likelihood_ratio, tokenize(*section)))
        )
        score = round(odds / (1 + odds), 9)
        rule = best_rules[section]
        if rule:
            return rule.host + rule.path, rule.verdict, score
        is_suspect = any(
            likelihood_ratio(token) > 1
            for token in blocked_tokens.intersection(tokenize(*section))
        )
        return None, BLOCK if is_suspect and score >= 0.9 else ALLOW, score

    expected = [(n, *classify(section)) for n, section in enumerate(sections)]
    assert {row[2] for row in expected if row[1] is None} == {ALLOW, BLOCK}
    pages_df = pages(
        spark,
        enumerate(f"x://{site}.tips/{directory}/" for site, directory in sections),
    )
    assert_rows_equal(
        classify_urls(pages_df, rules, words).drop("host", "path"), expected
    )
