"""Extract the aliases a wiki uses for its countries and measure how ambiguous each one is.

An *alias* is a name normalized to its tokens, so it is matched the same way as a search query.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factatlas.functions import markup
from factatlas.functions.text import tokens
from factatlas.operators.articles import drop_duplicate_pages, drop_incomplete
from factatlas.operators.extraction import extract_page_records
from factatlas.operators.links import redirect_targets
from factatlas.profiles import COUNTRY
from factatlas.skew.joins import lookup_join
from factatlas.sources.workspace import materialize


def _normalize_alias(name: Column | str) -> Column:
    return F.array_join(tokens(name), " ").alias("alias")


def _count_links_by_alias(articles: DataFrame, redirects: DataFrame) -> DataFrame:
    """Count ``links`` per ``alias`` and target ``page_id``, resolving redirects."""
    links = markup.extract_labelled_links(markup.preprocess_text("wikitext")).alias(
        "links"
    )
    # Aggregate before joining, so even a page with a billion inbound links has one row per label.
    link_counts = materialize(
        drop_duplicate_pages(articles.select("page_id", links))
        .select(F.inline("links"))
        .groupBy("target", _normalize_alias("label"))
        .count()
    )
    resolved_id = F.when(F.isnull("status"), F.col("page_id")).otherwise(
        F.col("target_id")
    )
    target_lookup = (
        articles.where(F.col("title") != "")
        .groupBy(F.col("title").alias("target"))
        .agg(F.min("page_id").alias("page_id"))
        .join(redirects, "page_id", "left")
        .select("target", resolved_id.alias("page_id"))
        .dropna()
    )
    by_page = lookup_join(link_counts, target_lookup, ["target"], "alias").groupBy(
        "alias", "page_id"
    )
    return materialize(by_page.agg(F.sum("count").alias("links")))


def country_aliases(pages: DataFrame) -> DataFrame:
    """Return one row per ``alias`` and country in flat pages, with its ``page_id`` and ``title``.

    Aliases come from a country's title, its name fact, its redirect titles and the labels of its
    inbound links. ``links`` counts the alias's links to this country and ``total_links`` its links
    to any page; ``countries`` is the number of countries that share the alias. ``is_name`` is false
    when the alias comes only from link labels.
    """
    countries = materialize(
        drop_duplicate_pages(extract_page_records(pages, COUNTRY.only("name")))
    )
    redirects = redirect_targets(pages)
    link_counts = _count_links_by_alias(drop_incomplete(pages), redirects)
    primary_names = countries.select(
        "page_id", F.explode(F.array("title", "name")).alias("name")
    )
    redirect_names = redirects.join(pages, "page_id").select("target_id", "title")
    names = primary_names.union(redirect_names)
    name_aliases = names.select(
        _normalize_alias("name"), "page_id", F.lit(0), F.lit(True)
    )
    mentions = materialize(
        link_counts.withColumn("is_name", F.lit(False))
        .union(name_aliases)
        .where(F.col("alias") != "")
        .groupBy("alias", "page_id")
        .agg(F.sum("links").alias("links"), F.bool_or("is_name").alias("is_name"))
    )
    aliases = materialize(
        lookup_join(mentions, countries.drop("name"), ["page_id"], "alias")
    )
    totals = (
        link_counts.select("alias", "links")
        .unionByName(aliases.select("alias", "page_id"), allowMissingColumns=True)
        .groupBy("alias")
        .agg(F.zeroifnull(F.sum("links")), F.count("page_id"))
        .toDF("alias", "total_links", "countries")
    )
    return lookup_join(aliases, totals, ["alias"], "page_id").select(
        "alias", "page_id", "title", "links", "total_links", "countries", "is_name"
    )
