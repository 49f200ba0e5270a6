"""Graph queries over the links, redirects, categories and templates in a dump."""

from pyspark.sql import DataFrame, SparkSession

from factatlas.operators import aliases, links, mentions
from factatlas.queries import inputs


def extract_wiki_links(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the links between articles, including dangling links."""
    return links.wiki_links(inputs.load_articles(spark, tables))


def resolve_redirects(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve each redirect chain to its final target page."""
    return links.redirect_targets(inputs.pages(spark, tables))


def rank_pages_by_links(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each article's PageRank, a query-independent ranking signal."""
    return links.link_importance(inputs.load_articles(spark, tables))


def country_category_members(
    spark: SparkSession, tables: str, root: str = "Category:Countries"
) -> DataFrame:
    """Return all articles in a category tree, with the country filter's result for each."""
    return links.category_members(inputs.load_articles(spark, tables), root)


def trace_infobox_wrappers(spark: SparkSession, tables: str) -> DataFrame:
    """Find all pages that transclude the country infobox, including any the marker check misses."""
    return links.template_users(inputs.load_articles(spark, tables))


def link_capitals_to_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Link each capital to its page and compute its share of the country's population."""
    return links.capital_pages(inputs.pages(spark, tables))


def build_country_aliases(spark: SparkSession, tables: str) -> DataFrame:
    """Collect country aliases from titles, redirects and links, with the ambiguity of each."""
    return aliases.country_aliases(inputs.pages(spark, tables)).drop("is_name")


def link_country_mentions(spark: SparkSession, tables: str) -> DataFrame:
    """Find linked and unlinked country mentions in articles and resolve each to a country."""
    return mentions.country_mentions(inputs.pages(spark, tables)).drop("length")
