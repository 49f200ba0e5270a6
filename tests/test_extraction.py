"""Tests for extracting typed records from pages."""

import pytest

from factatlas.operators import articles, extraction, infoboxes
from factatlas.profiles import COUNTRY, Profile
from factatlas.schemas import FACTS, PAGES_SCHEMA
from tests.support.build import make_df, infobox
from tests.support.compare import assert_rows_equal, collect_rows, collect_column

ARTICLES_SCHEMA = "page_id BIGINT, title STRING, wikitext STRING"


def make_articles_df(spark, *texts):
    return make_df(
        spark, [(n, "Land", text) for n, text in enumerate(texts)], ARTICLES_SCHEMA
    )


def test_select_articles_drops_null_title_or_text(spark):
    pages = [
        {"id": 1, "title": "", "revision": {"text": {"_value": ""}}},
        {"id": 2, "title": None, "revision": {"text": {"_value": "text"}}},
        {"id": 3, "title": "No text", "revision": {"text": None}},
        {"id": 4, "title": "No revision"},
    ]
    assert collect_rows(
        articles.select_articles(make_df(spark, pages, PAGES_SCHEMA))
    ) == [(1, "", "")]


def test_verdicts_match_profile_filter(spark):
    cases = [
        ("Alder", "{{Infobox country}}", "kept", None),
        ("Dogwood", "<!-- Infobox country -->", "kept", None),
        ("Special History", "{{Infobox country}}", "excluded_title", "history"),
        ("Socialist Alder", "{{Infobox country}}", "excluded_title", "list"),
        ("Birch", "{{infobox country}}", "no_marker", None),
        ("Cedar", "{{Infobox former country}}", "no_marker", None),
        ("Abbey", None, "incomplete", "abbey"),
        (None, "{{Infobox country}}", "incomplete", None),
    ]
    pages = make_df(
        spark, [(n, *case[:2]) for n, case in enumerate(cases)], ARTICLES_SCHEMA
    )
    verdicts = collect_rows(articles.explain_verdicts(pages), "verdict", "excluded_by")
    assert verdicts == [case[2:] for case in cases]
    assert collect_column(articles.filter_by_profile(pages), "title") == [
        "Alder",
        "Dogwood",
    ]


EXTRACTION_CASES = {
    ("common_name", "name"): [("United States", "United States"), ("", None)],
    ("capital", "capital"): [
        ("[[Bratislava]] {{coord|48|N}}", "Bratislava"),
        ("[[Washington, D.C.]]", "Washington D.C."),
        ("[[Bogot&aacute;]] (seat)", "Bogotá"),
        ("[[Port-au-Prince]]", "Port-au-Prince"),
        ("[[N'Djamena]]", "N'Djamena"),
        ("[[Mira Port|Mira]]", "Mira Port"),
    ],
    ("currency", "currency"): [
        ("[[Euro]] ([[Euro sign|€]])", "Euro"),
        ("[[Euro]] | currency_code = EUR", "Euro"),
        ("{{unbulleted list|[[Euro]]|[[Peso]]}}", "Euro Peso"),
    ],
    ("population_estimate", "population"): [
        ("{{increase}} 5,450,421 (2020)", 5450421),
        ("1,000<ref>2021</ref>", 1000),
        ("", None),
    ],
    ("area_km2", "area"): [("49,035.5", 49035.5), ("49,035 <!-- note -->", 49035)],
    ("GDP_PPP", "gdp"): [
        ("$2.5&nbsp;billion", 2.5e9),
        ("{{nowrap|{{increase}} $3.5 trillion}}", 3.5e12),
        ("$12 thousand", None),
    ],
}


@pytest.mark.parametrize(("param", "fact"), EXTRACTION_CASES)
def test_extracts_facts_from_infobox_values(spark, param, fact):
    raw_values, expected = zip(*EXTRACTION_CASES[param, fact])
    articles_df = make_articles_df(
        spark, *(infobox(**{param: value}) for value in raw_values)
    )
    extract_fact = getattr(extraction, f"extract_{fact}")
    assert collect_column(extraction.extract_records(articles_df), fact) == list(
        expected
    )
    assert collect_column(extract_fact(articles_df), fact) == list(expected)
    assert extract_fact(articles_df).columns == ["page_id", "title", fact]


def test_population_falls_back_to_census(spark):
    estimates = ["10", "0", "", "many"]
    texts = [
        infobox(population_estimate=value, population_census="2,250")
        for value in estimates
    ]
    records = extraction.extract_records(
        make_articles_df(spark, *texts, ""), with_sources=True
    )
    assert collect_rows(records, "population", "population_source") == [
        (10, "population_estimate"),
        (0, "population_estimate"),
        (2250, "population_census"),
        (2250, "population_census"),
        (None, None),
    ]


def test_repeated_parameters_concatenate_text_and_use_first_for_numbers(spark):
    trailing_text = "| capital = B\n<!-- | capital = C -->| area_km2 = 5"
    text = infobox(capital="A", area_km2="?") + trailing_text
    records = extraction.extract_records(make_articles_df(spark, text))
    assert collect_rows(records, "capital", "area") == [("A B", None)]


def test_extracts_languages_from_full_article_when_parameter_is_present(spark):
    articles_df = make_articles_df(
        spark,
        "| languages = [[French language]]\nOfficial languages include the Latin language.",
        "| official_languages = [[French language]]",
        "| languages = none",
    )
    languages = collect_column(extraction.extract_languages(articles_df), "languages")
    assert languages == [["French language", "Latin language"], None, []]


def test_article_without_facts_is_kept(spark):
    records = extraction.extract_page_records(make_articles_df(spark, infobox()))
    assert collect_rows(records, *FACTS) == [(None,) * len(FACTS)]


def test_extracts_records_with_custom_profile(spark):
    river_profile = Profile(
        marker="Infobox river",
        excluded_title_words=["(draft)"],
        text_facts={"ends at": "mouth"},
        numeric_facts={"length": ["length (km)", "length"]},
    )
    text = infobox("river", **{"mouth": "[[Mira Bay]]", "length (km)": "1,200"})
    pages = make_df(
        spark,
        [(1, "Tar", text), (2, "Tar (Draft)", text), (3, "draft", "")],
        ARTICLES_SCHEMA,
    )
    assert collect_rows(extraction.extract_page_records(pages, river_profile)) == [
        (1, "Tar", "Mira Bay", 1200)
    ]


def test_profile_rejects_string_instead_of_list():
    with pytest.raises(ValueError, match="must be lists"):
        Profile("Infobox river", numeric_facts={"length": "length_km"})


def test_coverage_assigns_each_article_to_one_category(spark):
    texts = [
        infobox(),
        infobox(area_km2=""),
        infobox(area_km2="big"),
        infobox(area_km2=5) * 2,
    ]
    report = extraction.parameter_coverage(
        make_articles_df(spark, *texts), COUNTRY.only("area")
    )
    assert collect_rows(report) == [("area_km2", 4, 1, 1, 1, 1, 1, 0.25)]


def test_infobox_parameters_preserve_nested_values(spark):
    nested = "{{Infobox flag|of=[[A|b]]}}"
    text = f"{{{{ Infobox_Land | a = x\ny | unnamed | b = {nested} }}}} {{{{infobox open | c = 1"
    assert_rows_equal(
        infoboxes.infobox_parameters(make_articles_df(spark, text, "no infobox")),
        [
            (0, 1, 1, "infobox land", "a", "x\ny"),
            (0, 1, 2, "infobox land", "b", nested),
            (0, 2, 1, "infobox flag", "of", "[[A|b]]"),
        ],
    )


def test_population_shares_require_percentage_and_link(spark):
    text = infobox(
        religion="{{ubl\n|62.5 % [[Aric faith|Aric]]\n|3% none\n|1%[[Other]]}}"
    )
    assert_rows_equal(
        infoboxes.population_shares(make_articles_df(spark, text)),
        [(0, "religion", 1, "Aric faith", 62.5), (0, "religion", 2, "Other", 1.0)],
    )
