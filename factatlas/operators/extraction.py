"""Extract typed facts from article text. Each record depends on one row, so no shuffle is needed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factatlas.functions import markup, values
from factatlas.operators.articles import filter_by_profile
from factatlas.profiles import COUNTRY, Profile
from factatlas.sources.tables import single_row_df

COVERAGE_OUTCOMES = ("missing", "blank", "unreadable", "usable")


def _with_raw_values(articles: DataFrame, profile: Profile) -> DataFrame:
    """Add ``_text`` (the preprocessed text) and ``_raw`` (the raw values of each parameter).

    Storing all parameters in one array keeps the long cleaning expression in the plan only once.
    """
    raw_values = F.array(
        *(values.extract_raw_values("_lines", param) for param in profile.params)
    )
    return (
        articles.withColumn("_text", markup.preprocess_text("wikitext"))
        .withColumn("_lines", values.extract_assignment_lines("_text", profile.params))
        .withColumn("_raw", raw_values.cast("ARRAY<ARRAY<STRING>>"))
    )


def _build_fact_columns(profile: Profile, with_sources: bool) -> dict[str, Column]:
    """Build fact columns from ``_text`` and the per-parameter ``_cleaned`` and ``_amounts``."""
    param_index = profile.params.index
    facts = {}
    for fact, param in profile.text_facts.items():
        facts[fact] = values.null_if_empty(
            F.array_join(F.col("_cleaned")[param_index(param)], " ")
        )
    for fact, params in profile.numeric_facts.items():
        amounts = {param: F.col("_amounts")[param_index(param)] for param in params}
        facts[fact] = F.coalesce(*amounts.values())
        if with_sources:
            sources = (
                F.when(amount.isNotNull(), param) for param, amount in amounts.items()
            )
            facts[f"{fact}_source"] = F.coalesce(*sources)
    if profile.languages_param:
        has_param = F.col("_text").rlike(
            values.assignment_pattern([profile.languages_param])
        )
        language_names = values.filter_language_names(
            values.extract_language_phrases("_text")
        )
        facts["languages"] = F.when(has_param, language_names)
    return facts


def extract_records(
    articles: DataFrame, profile: Profile = COUNTRY, with_sources: bool = False
) -> DataFrame:
    """Replace ``wikitext`` with the profile's fact columns, which are null where not found.

    Text facts concatenate all values of their parameter. Numeric facts parse only the first value.
    Languages are collected from the whole article, provided it has the languages parameter.
    With ``with_sources``, ``<fact>_source`` names the parameter that each number came from.
    """
    facts = _build_fact_columns(profile, with_sources)
    return (
        _with_raw_values(articles, profile)
        .withColumn(
            "_cleaned",
            F.transform("_raw", lambda raw: F.transform(raw, values.cleaned)),
        )
        .withColumn(
            "_amounts", F.transform("_cleaned", lambda v: values.quantity(F.get(v, 0)))
        )
        .select(
            *(column for column in articles.columns if column != "wikitext"),
            *(column.alias(name) for name, column in facts.items()),
        )
    )


def extract_page_records(pages: DataFrame, profile: Profile = COUNTRY) -> DataFrame:
    """Extract ``page_id``, ``title`` and facts from every flat page that matches the profile."""
    articles = filter_by_profile(pages, profile).select("page_id", "title", "wikitext")
    return extract_records(articles, profile)


def extract_name(articles: DataFrame) -> DataFrame:
    """Extract the common name from each country article."""
    return extract_records(articles, COUNTRY.only("name"))


def extract_capital(articles: DataFrame) -> DataFrame:
    """Extract the capital from each country article, using the target of a piped link."""
    return extract_records(articles, COUNTRY.only("capital"))


def extract_population(articles: DataFrame) -> DataFrame:
    """Extract the population estimate from each country article, falling back to the census."""
    return extract_records(articles, COUNTRY.only("population"))


def extract_area(articles: DataFrame) -> DataFrame:
    """Extract the area in square kilometres from each country article."""
    return extract_records(articles, COUNTRY.only("area"))


def extract_gdp(articles: DataFrame) -> DataFrame:
    """Extract the GDP at purchasing power parity from each country article."""
    return extract_records(articles, COUNTRY.only("gdp"))


def extract_currency(articles: DataFrame) -> DataFrame:
    """Extract the currency from each country article."""
    return extract_records(articles, COUNTRY.only("currency"))


def extract_languages(articles: DataFrame) -> DataFrame:
    """Extract the sorted languages from each country article; null if the parameter is missing."""
    return extract_records(articles, COUNTRY.only("languages"))


def values_by_parameter(articles: DataFrame, profile: Profile = COUNTRY) -> DataFrame:
    """Return one row per distinct article and ``param``, with its ``raw_values`` array."""
    values_by_param = F.map_from_arrays(F.lit(profile.params), "_raw")
    return (
        _with_raw_values(articles, profile)
        .select("page_id", "_raw")
        .distinct()
        .select("page_id", F.explode(values_by_param).alias("param", "raw_values"))
    )


def parameter_values(articles: DataFrame, profile: Profile = COUNTRY) -> DataFrame:
    """Return the raw and cleaned value of every occurrence of the profile's parameters."""
    return (
        values_by_parameter(articles, profile)
        .select(
            "page_id",
            "param",
            F.posexplode("raw_values").alias("occurrence", "raw_value"),
        )
        .withColumn("occurrence", F.col("occurrence") + 1)
        .withColumn("cleaned", values.cleaned("raw_value"))
    )


def parameter_quantities(articles: DataFrame, profile: Profile = COUNTRY) -> DataFrame:
    """Return the parsed amount and number format of every occurrence of a numeric parameter."""
    return (
        parameter_values(articles, profile.only(*profile.numeric_facts))
        .drop("raw_value")
        .withColumn("form", values.quantity_form("cleaned"))
        .withColumn("amount", values.quantity("cleaned"))
    )


def parameter_coverage(articles: DataFrame, profile: Profile = COUNTRY) -> DataFrame:
    """Count the articles where each parameter is missing, blank, unreadable, usable or repeated."""
    occurrence_count = F.array_size("raw_values")
    outcome = F.col("outcome")
    is_numeric = F.col("param").isin(profile.numeric_params)
    first_value_outcome = (
        F.when(occurrence_count == 0, "missing")
        .when(F.isnull("cleaned"), "blank")
        .when(is_numeric & values.quantity("cleaned").isNull(), "unreadable")
        .otherwise("usable")
    )
    all_params = F.explode(F.lit(profile.params)).alias("param")
    return (
        values_by_parameter(articles, profile)
        .withColumn("cleaned", values.cleaned(F.get("raw_values", 0)))
        .withColumn("outcome", first_value_outcome)
        .unionByName(
            single_row_df(articles.sparkSession).select(all_params),
            allowMissingColumns=True,
        )
        .groupBy("param")
        .agg(
            F.count(outcome).alias("articles"),
            *(F.count_if(outcome == name).alias(name) for name in COVERAGE_OUTCOMES),
            F.count_if(occurrence_count > 1).alias("repeated"),
        )
        .withColumn("usable_share", F.try_divide("usable", "articles"))
    )
