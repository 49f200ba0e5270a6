"""Relationships between pages: links, redirects, categories and template calls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factatlas.functions import markup
from factatlas.operators import graph
from factatlas.operators.articles import (
    drop_duplicate_pages,
    drop_incomplete,
    matches_profile,
)
from factatlas.operators.extraction import extract_page_records
from factatlas.profiles import COUNTRY, SETTLEMENT
from factatlas.skew.joins import lookup_join
from factatlas.sources.workspace import materialize

CATEGORY_PREFIX = "Category:"
TEMPLATE_PREFIX = "Template:"


def _normalize_titles(names: Column) -> Column:
    return F.array_remove(F.transform(names, markup.page_name), "")


def _extract_linked_titles() -> Column:
    return _normalize_titles(
        markup.extract_link_targets(markup.preprocess_text("wikitext"))
    )


def _extract_outlinks(articles: DataFrame) -> DataFrame:
    """Return the ``page_id``, ``title`` and link ``targets`` of each distinct article."""
    outlinks = articles.select(
        "page_id", "title", _extract_linked_titles().alias("targets")
    )
    return materialize(drop_duplicate_pages(outlinks))


def _resolve_links(outlinks: DataFrame) -> DataFrame:
    """Return one row per link, with the lowest page id for the target title as ``target_id``."""
    by_title = outlinks.groupBy(F.col("title").alias("target"))
    target_ids = by_title.agg(F.min("page_id").alias("target_id"))
    links = outlinks.select("page_id", F.explode("targets").alias("target"))
    return lookup_join(links, target_ids, ["target"], "page_id", "left")


def wiki_links(articles: DataFrame) -> DataFrame:
    """Count links per article and target. ``target_id`` is null for broken links."""
    links = _resolve_links(_extract_outlinks(articles))
    return links.groupBy("page_id", "target", "target_id").agg(
        F.count("*").alias("link_count")
    )


def link_importance(articles: DataFrame) -> DataFrame:
    """Compute each article's in-degree, out-degree and PageRank, scaled to a mean of 1."""
    outlinks = _extract_outlinks(articles)
    # collect_set is safe here: a page's targets are bounded by the size of its own text.
    nodes = materialize(
        _resolve_links(outlinks)
        .where(F.col("target_id") != F.col("page_id"))
        .unionByName(outlinks.select("page_id"), allowMissingColumns=True)
        .groupBy(F.col("page_id").alias("node"))
        .agg(F.collect_set("target_id").alias("targets"))
        .withColumn("out_links", F.size("targets").cast("long"))
    )
    in_degrees = (
        nodes.select(F.explode("targets").alias("node")).groupBy("node").count()
    )
    return (
        outlinks.withColumn("node", F.col("page_id"))
        .join(nodes.drop("targets"), "node")
        .join(graph.page_rank(nodes), "node")
        .join(in_degrees, "node", "left")
        .select(
            "page_id",
            "title",
            F.zeroifnull("count").alias("in_links"),
            "out_links",
            "score",
        )
    )


def redirect_targets(pages: DataFrame) -> DataFrame:
    """Follow each redirect in the flat pages and mark it ``resolved``, ``broken`` or ``loop``."""
    nodes = materialize(pages.select("page_id", "title", "redirect_title").distinct())
    is_redirect = F.isnotnull("redirect_title")
    by_title = nodes.groupBy(F.col("title").alias("label")).agg(
        F.min("page_id").alias("target"),
        F.min_by(is_redirect, "page_id").alias("goes_on"),
    )
    redirects = nodes.where(is_redirect).select(
        F.col("page_id").alias("node"), F.col("redirect_title").alias("label")
    )
    first_hops = lookup_join(redirects, by_title, ["label"], "node", "left")
    is_loop = F.col("goes_on")
    is_resolved = ~is_loop & F.isnotnull("target")
    return graph.resolve_chains(first_hops.fillna({"goes_on": False})).select(
        F.col("node").alias("page_id"),
        F.when(is_resolved, "resolved")
        .when(is_loop, "loop")
        .otherwise("broken")
        .alias("status"),
        F.when(is_resolved, F.col("target")).alias("target_id"),
        F.when(is_resolved, F.col("label")).alias("target_title"),
        F.when(is_resolved, F.col("hops").cast("int")).alias("hops"),
    )


def _find_descendant_pages(
    articles: DataFrame, parents: Column, root: str, prefix: str
) -> DataFrame:
    """Find the articles that reach ``root`` through pages whose titles start with ``prefix``.

    The breadth-first search covers only the few prefixed pages. All other articles get their
    depth from a single join.
    """
    members = articles.select(
        "page_id",
        "title",
        matches_profile().alias("kept"),
        F.array_distinct(parents).alias("parent"),
    )
    edges = materialize(drop_duplicate_pages(members)).withColumn(
        "parent", F.explode("parent")
    )
    inner_edges = edges.where(F.col("title").startswith(prefix)).withColumnRenamed(
        "title", "child"
    )
    depths = graph.compute_bfs_depths(inner_edges, root).withColumnRenamed(
        "node", "parent"
    )
    return (
        lookup_join(edges, depths, ["parent"], "page_id")
        .groupBy("page_id", "title", "kept")
        .agg((F.min("depth") + 1).alias("depth"))
        .select("page_id", "title", "depth", "kept")
    )


def category_members(articles: DataFrame, root: str) -> DataFrame:
    """Return the articles under a category, with their minimum depth and country filter result."""
    categories = F.filter(
        _extract_linked_titles(), lambda t: t.startswith(CATEGORY_PREFIX) | (t == root)
    )
    return _find_descendant_pages(articles, categories, root, CATEGORY_PREFIX)


def template_users(articles: DataFrame, template: str = COUNTRY.marker) -> DataFrame:
    """Return the articles that call a template directly (depth 1) or through wrapper templates."""
    names = _normalize_titles(
        markup.extract_template_names(markup.preprocess_text("wikitext"))
    )
    template_titles = F.transform(
        names, lambda name: F.concat(F.lit(TEMPLATE_PREFIX), name)
    )
    return _find_descendant_pages(
        articles, template_titles, TEMPLATE_PREFIX + template, TEMPLATE_PREFIX
    )


def _build_capital_page_lookup(pages: DataFrame) -> DataFrame:
    """Map each possible ``capital`` name to its ``capital_page_id``, following redirects."""
    # Cleaning strips commas from capitals, so strip them from titles to make the join keys match.
    ids_by_name = (
        drop_incomplete(pages)
        .groupBy(F.replace("title", F.lit(",")).alias("capital"))
        .agg(F.min("page_id").alias("page_id"))
    )
    resolved_id = F.when(F.isnull("status"), F.col("page_id")).otherwise(
        F.col("target_id")
    )
    return ids_by_name.join(redirect_targets(pages), "page_id", "left").select(
        "capital", resolved_id.alias("capital_page_id")
    )


def capital_pages(pages: DataFrame) -> DataFrame:
    """Return each country's capital with its page id, population and population share."""
    countries = materialize(
        drop_duplicate_pages(
            extract_page_records(pages, COUNTRY.only("capital", "population"))
        )
    )
    settlements = drop_duplicate_pages(
        extract_page_records(pages, SETTLEMENT.only("population"))
    ).select(
        F.col("page_id").alias("capital_page_id"),
        F.col("population").alias("capital_population"),
    )
    with_capital = countries.where(F.isnotnull("capital"))
    with_capital_page = materialize(
        lookup_join(
            with_capital,
            _build_capital_page_lookup(pages),
            ["capital"],
            "page_id",
            "left",
        )
    )
    return lookup_join(
        with_capital_page, settlements, ["capital_page_id"], "page_id", "left"
    ).select(
        "page_id",
        "title",
        "capital",
        "capital_page_id",
        "capital_population",
        F.try_divide("capital_population", "population").alias("population_share"),
    )
