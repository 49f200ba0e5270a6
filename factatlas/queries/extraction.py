"""Queries that extract cleaned text, parameter values and typed facts from dump pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factatlas.functions import markup
from factatlas.operators import cleaning, extraction, infoboxes, templates
from factatlas.operators.articles import (
    deduplicate_pages,
    drop_duplicate_pages,
    explain_verdicts,
)
from factatlas.profiles import COUNTRY, SETTLEMENT
from factatlas.queries import inputs
from factatlas.schemas import FACTS, NUMERIC_FACTS, TEXT_FACTS


def select_articles(spark: SparkSession, tables: str) -> DataFrame:
    """Return the deduplicated pages that have both a title and text."""
    return deduplicate_pages(inputs.load_articles(spark, tables))


def filter_country_articles(spark: SparkSession, tables: str) -> DataFrame:
    """Report whether each page is a country article, with the reason for any exclusion."""
    return drop_duplicate_pages(explain_verdicts(inputs.pages(spark, tables)))


def decode_entities(spark: SparkSession, tables: str) -> DataFrame:
    """Decode one level of HTML entities in each article and count the entities."""
    articles = select_articles(spark, tables).select(
        "page_id",
        F.col("wikitext").alias("decoded"),
        markup.entity_count("wikitext").alias("entity_count"),
    )
    return cleaning.decode_entities(articles, "decoded")


def strip_tags(spark: SparkSession, tables: str) -> DataFrame:
    """Strip comments, footnotes and tags from decoded articles and count the removed characters."""
    decoded_articles = decode_entities(spark, tables).withColumn(
        "prepared", F.col("decoded")
    )
    removed_chars = (
        (F.length("decoded") - F.length("prepared")).cast("long").alias("removed_chars")
    )
    return cleaning.strip_tags(decoded_articles, "prepared").select(
        "page_id", "prepared", removed_chars
    )


def clean_parameter_values(spark: SparkSession, tables: str) -> DataFrame:
    """Return the raw and cleaned value of each fact parameter occurrence in country articles."""
    return extraction.parameter_values(inputs.load_country_articles(spark, tables))


def parse_quantities(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each population, area and GDP value as a number and report its source format."""
    return extraction.parameter_quantities(inputs.load_country_articles(spark, tables))


def extract_text_facts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the common name, capital and currency from each country article."""
    return inputs.load_dump_records(spark, tables, COUNTRY.only(*TEXT_FACTS))


def extract_numeric_facts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each country article's population, its source (estimate or census), area and GDP."""
    articles = inputs.load_country_articles(spark, tables)
    profile = COUNTRY.only(*NUMERIC_FACTS)
    records = extraction.extract_records(articles, profile, with_sources=True)
    population_source = F.substring_index("population_source", "_", -1).alias(
        "population_source"
    )
    return drop_duplicate_pages(records).select(
        "page_id", "title", "population", population_source, "area", "gdp"
    )


def extract_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Extract and count the languages mentioned in each country article."""
    page_languages = drop_duplicate_pages(
        extraction.extract_languages(inputs.load_country_articles(spark, tables))
    )
    return inputs.stringify_array_column(
        page_languages.withColumn("language_count", F.array_size("languages"))
    )


def extract_country_records(spark: SparkSession, tables: str) -> DataFrame:
    """Extract one record with seven typed facts per country article."""
    return inputs.stringify_array_column(
        inputs.load_dump_records(spark, tables).select("page_id", "title", *FACTS)
    )


def extract_settlement_records(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each settlement's name, country and population using the ``SETTLEMENT`` profile."""
    return inputs.load_dump_records(spark, tables, SETTLEMENT)


def fact_coverage_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report how often each fact parameter is usable, to show where extraction loses data."""
    return extraction.parameter_coverage(inputs.load_country_articles(spark, tables))


def extract_infobox_parameters(spark: SparkSession, tables: str) -> DataFrame:
    """Extract all infobox parameters, keeping nested and multiline values intact."""
    return infoboxes.infobox_parameters(inputs.load_articles(spark, tables))


def infobox_parameter_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Report parameter usage per infobox type, to identify other facts worth extracting."""
    return infoboxes.parameter_usage(extract_infobox_parameters(spark, tables))


def extract_population_shares(spark: SparkSession, tables: str) -> DataFrame:
    """Extract religion and ethnic group percentages from the infoboxes of country articles."""
    return infoboxes.population_shares(inputs.load_country_articles(spark, tables))


def expand_templates(spark: SparkSession, tables: str) -> DataFrame:
    """Extract country records after template expansion, showing the pages and facts it adds."""
    return inputs.stringify_array_column(
        templates.extract_expanded_records(inputs.pages(spark, tables))
    )
