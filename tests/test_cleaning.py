"""Unit tests for the individual cleaning rules."""

import random
import re
import time

import pytest

from factatlas.functions import markup, values
from factatlas.operators import cleaning
from tests.support.build import make_df
from tests.support.compare import collect_column


@pytest.fixture
def assert_maps(spark):
    """Return a helper that checks a cleaning transform against (input, expected) pairs."""

    def check(transform, cases, column_type="STRING"):
        df = make_df(spark, [(value,) for value, _ in cases], f"value {column_type}")
        assert collect_column(transform(df, "value"), "value") == [
            expected for _, expected in cases
        ]

    return check


def as_column_transform(column_fn):
    return lambda df, column: df.withColumn(column, column_fn(df[column]))


def test_entities_are_decoded_exactly_once(assert_maps):
    assert_maps(
        cleaning.decode_entities,
        [
            ("&amp;lt;", "&lt;"),
            ("&#8364; &#x20AC; &#X20ac; &euro;", "€ € € €"),
            ("&apos;&nbsp;&#x1F600;", "'\N{NO-BREAK SPACE}\N{GRINNING FACE}"),
            ("&#65279;&#0000065;", "\N{ZERO WIDTH NO-BREAK SPACE}A"),
            ("&&amp;;", "&&;"),
            ("amp; first", "amp; first"),
            ("", ""),
            (None, None),
        ],
    )


def test_invalid_entities_are_left_unchanged(assert_maps):
    texts = [
        "&bogus; AT&T &",
        "&amp &Amp; &#; &#x;",
        "&#0; &#55296; &#1114112; &#99999999999;",
    ]
    assert_maps(cleaning.decode_entities, [(text, text) for text in texts])
    assert_maps(
        as_column_transform(markup.entity_count),
        [*((text, 0) for text in texts), ("&lt;&#62;", 2)],
    )


def test_strips_comments_footnotes_and_tags(assert_maps):
    assert_maps(
        cleaning.strip_tags,
        [
            ("a<!-- b\nc -->d", "ad"),
            ("1,000<ref name=x/> and<ref>2021\n</ref>", "1,000 and"),
            ("<b>kept</b>", "kept"),
            ("<a\nhref>", "<a\nhref>"),
            ("<references/>x<refer>y</refer>", "xy"),
            (" a\N{NO-BREAK SPACE}b ", " a b "),
        ],
    )


@pytest.mark.parametrize(
    "span", [*markup.TAGS, markup.LINK], ids=lambda span: span.rest
)
def test_skipping_unclosed_markup_matches_naive_regex(assert_maps, span):
    fragments = [
        "<!--",
        "-->",
        "<ref",
        "<ref>",
        "</ref>",
        "/>",
        "[[",
        "]]",
        *"<>[]|/ \n$\\x",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(3000)]
    naive_regex = re.compile(span.opening + span.rest, re.DOTALL)
    cases = [
        (text, naive_regex.sub(lambda match: "".join(match.groups()), text))
        for text in texts
    ]
    assert_maps(as_column_transform(lambda text: markup.strip_spans(text, span)), cases)


def test_malformed_markup_is_cleaned_in_linear_time(assert_maps):
    # Synthetic, deliberately malformed markup. A quadratic implementation would take hours.
    text = "<!--<ref [[" * 100_000
    clean = as_column_transform(
        lambda value: markup.strip_spans(markup.without_tags(value), markup.LINK)
    )
    start = time.monotonic()
    assert_maps(clean, [(text, text)])
    assert time.monotonic() - start < 60


def test_strips_parameter_names(assert_maps):
    assert_maps(
        cleaning.strip_param_names,
        [
            ("| capital = Mira", " Mira"),
            ("currency=Euro", "Euro"),
            ("| currency_code = EUR", "| currency_code = EUR"),
        ],
    )


def test_strips_noise_words_only_as_template_names(assert_maps):
    assert_maps(
        cleaning.strip_noise,
        [
            ("{{IncreaseNeutral}}5", " 5"),
            ("{{unbulleted list|a|b}}", " a|b}}"),
            ("Hidden Valley socialist increase", "Hidden Valley socialist increase"),
        ],
    )


def test_strips_punctuation_except_single_apostrophes(assert_maps):
    assert_maps(
        cleaning.strip_punctuation,
        [("[[N'Dara]],\t''(x)''|y\n", "N'Dara x y"), (" [] ", None), (None, None)],
    )


def test_matches_are_cleaned_and_concatenated(assert_maps):
    cases = [
        (["[[A|a]]", "", None, "B (old)"], "A B"),
        (["{{steady}}"], None),
        ([], None),
    ]
    assert_maps(cleaning.merge_matches, cases, "ARRAY<STRING>")


QUANTITY_CASES = [
    ("49035.5", 49035.5, "bare"),
    ("$ 100.", 100.0, "bare"),
    ("0", 0.0, "bare"),
    ("$33.68 billion", 33_680_000_000.0, "billion"),
    ("US$1.5trillion or so", 1.5e12, "trillion"),
    ("750 million", 750e6, "million"),
    ("$12 thousand", None, "unreadable"),
    ("about 500", None, "unreadable"),
    ("2 Million", None, "unreadable"),
    (None, None, "empty"),
]


def test_quantities_are_scaled_exactly(assert_maps):
    assert_maps(
        cleaning.parse_quantity, [(text, amount) for text, amount, _ in QUANTITY_CASES]
    )
    assert_maps(
        as_column_transform(values.quantity_form),
        [(text, form) for text, _, form in QUANTITY_CASES],
    )


def test_drops_duplicate_and_generic_languages(assert_maps):
    phrases = ["Latin language", "The language", "French language", "Latin language"]
    languages = ["French language", "Latin language"]
    assert_maps(
        cleaning.distinct_matches,
        [(phrases, [*languages, "The language"])],
        "ARRAY<STRING>",
    )
    assert_maps(
        cleaning.drop_generic_languages,
        [(phrases, languages), ([], [])],
        "ARRAY<STRING>",
    )


def test_page_names_are_normalized_to_title_format(assert_maps):
    cases = [(" mira_ port\t", "Mira port"), ("é", "É"), ("_", "")]
    assert_maps(as_column_transform(markup.page_name), cases)
