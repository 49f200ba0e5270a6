"""Country mention detection and alias disambiguation in article text."""

import random

import pytest

from factatlas.operators.mentions import disambiguate_aliases, find_mentions
from tests.support.build import make_df
from tests.support.compare import assert_rows_equal


def greedy_longest_matches(tokens, aliases):
    pos = 0
    while pos < len(tokens):
        length = max(
            (n for n in range(1, 5) if tuple(tokens[pos : pos + n]) in aliases),
            default=0,
        )
        if length:
            yield pos, " ".join(tokens[pos : pos + length])
        pos += length or 1


@pytest.mark.usefixtures("either_plans")
def test_mentions_use_leftmost_longest_matching(spark):
    rng = random.Random(3)
    aliases = {tuple(rng.choices("abcd", k=rng.randint(2, 4))) for _ in range(25)}
    aliases |= {("b",), ("a", "a")}
    pages = {n: rng.choices("abcde", k=rng.randrange(40)) for n in range(60)} | {
        60: ["a"] * 999
    }
    rows = [(n, "Title", ", ".join(tokens).upper()) for n, tokens in pages.items()]
    articles_df = make_df(
        spark, rows + rows[:5], "page_id BIGINT, title STRING, wikitext STRING"
    )
    aliases_df = make_df(
        spark, [(" ".join(alias),) for alias in aliases], "alias STRING"
    )
    assert_rows_equal(
        find_mentions(articles_df, aliases_df).select("page_id", "pos", "alias"),
        [
            (n, *match)
            for n, tokens in pages.items()
            for match in greedy_longest_matches(tokens, aliases)
        ],
    )


def test_alias_resolves_to_most_linked_country_with_that_name(spark):
    aliases = [
        ("mira", 1, "Old Mira", 2, True),
        ("mira", 3, "Upper Mira", 5, True),
        ("mira", 2, "New Mira", 5, True),
        ("mira", 4, "Alder", 9, False),
        ("here", 4, "Alder", 9, False),
    ]
    schema = "alias STRING, page_id BIGINT, title STRING, links BIGINT, is_name BOOLEAN"
    assert_rows_equal(
        disambiguate_aliases(make_df(spark, aliases, schema)),
        [("mira", 2, "New Mira", 3)],
    )
