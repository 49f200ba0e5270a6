"""Find country mentions in articles, linked or not, and resolve each one to a country.

The alias table grows with the wiki, so it is joined rather than compiled into a matcher for each
task. Tokens are first matched against the first token of each alias. Candidate n-grams are then
built only at those positions, and only at the lengths of those aliases, and looked up in full.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factatlas.functions import markup
from factatlas.functions.text import tokens
from factatlas.operators.aliases import country_aliases
from factatlas.operators.articles import drop_incomplete, drop_duplicate_pages_with_text
from factatlas.skew.joins import lookup_join, prefilter_by_key_hash
from factatlas.sources.workspace import materialize


def disambiguate_aliases(aliases: DataFrame) -> DataFrame:
    """Map each ``alias`` to the country it most often links to, ignoring link-label-only aliases.

    Ties go to the lower id. ``candidates`` counts the countries that have the alias as a name.
    """
    top_candidate = F.min(F.struct(-F.col("links"), "page_id", "title"))
    return (
        aliases.where(F.col("is_name"))
        .groupBy("alias")
        .agg(top_candidate["page_id"], top_candidate["title"], F.count("*"))
        .toDF("alias", "country_id", "country_title", "candidates")
    )


def _find_alias_matches(texts: DataFrame, alias_lookup: DataFrame) -> DataFrame:
    """Find all token spans (``pos``, ``length``) that match an alias, including overlaps."""
    alias_tokens = F.split("alias", " ")
    first_tokens = materialize(
        alias_lookup.groupBy(alias_tokens[0].alias("word")).agg(
            F.collect_set(F.size(alias_tokens)).alias("lengths")
        )
    )
    all_tokens = texts.select("page_id", F.posexplode("words").alias("pos", "word"))
    candidate_starts = materialize(
        prefilter_by_key_hash(all_tokens, first_tokens, ["word"])
    )
    spans = (
        lookup_join(candidate_starts, first_tokens, ["word"], "page_id")
        .withColumn("length", F.explode("lengths"))
        .groupBy("page_id")
        .agg(F.collect_list(F.struct("pos", "length")).alias("runs"))
    )
    ngrams = (
        texts.join(spans, "page_id")
        .select("page_id", "words", F.inline("runs"))
        .where(F.col("pos") + F.col("length") <= F.size("words"))
        .withColumn(
            "alias",
            F.array_join(F.slice("words", F.col("pos") + 1, F.col("length")), " "),
        )
        .drop("words")
    )
    candidates = materialize(prefilter_by_key_hash(ngrams, alias_lookup, ["alias"]))
    return lookup_join(candidates, alias_lookup, ["alias"], "page_id")


def _select_leftmost_longest(matches: DataFrame) -> DataFrame:
    """Select the leftmost-longest matches. Only overlapping spans are collected together."""

    def append_if_disjoint(acc: Column, span: Column) -> Column:
        last = F.element_at(acc, -1)
        is_disjoint = span["pos"] >= last["pos"] + last["length"]
        return F.when(is_disjoint, F.array_append(acc, span)).otherwise(acc)

    page_window = Window.partitionBy("page_id").orderBy("pos", F.desc("length"))
    preceding_window = page_window.rowsBetween(Window.unboundedPreceding, -1)
    overlaps = F.max(F.col("pos") + F.col("length")).over(preceding_window) > F.col(
        "pos"
    )
    other_columns = matches.drop("page_id", "pos").columns
    spans = F.sort_array(
        F.collect_list(F.struct("pos", -F.col("length"), *other_columns))
    )
    return (
        matches.withColumn("is_first", ~F.coalesce(overlaps, F.lit(False)))
        .withColumn("tangle", F.count_if("is_first").over(page_window))
        .groupBy("page_id", "tangle")
        .agg(spans.alias("runs"))
        .select(
            "page_id",
            F.inline(F.aggregate("runs", F.slice("runs", 1, 1), append_if_disjoint)),
        )
        .select("page_id", "pos", *other_columns)
    )


def find_mentions(articles: DataFrame, alias_lookup: DataFrame) -> DataFrame:
    """Return each mention's ``page_id``, token ``pos``, ``length`` and ``alias_lookup`` columns.

    ``alias_lookup`` has one row per ``alias``, a name's tokens joined by spaces. The preprocessed
    text is scanned left to right: the longest alias starting at a token is a mention, and the scan
    resumes after it. Duplicate articles are counted once.
    """
    words = tokens(markup.preprocess_text("wikitext")).alias("words")
    texts = materialize(
        drop_duplicate_pages_with_text(articles).select("page_id", words)
    )
    return _select_leftmost_longest(
        _find_alias_matches(texts, materialize(alias_lookup))
    )


def country_mentions(pages: DataFrame) -> DataFrame:
    """Run ``find_mentions`` on flat pages, using their country titles, names and redirects."""
    articles = drop_incomplete(pages).select("page_id", "title", "wikitext")
    return find_mentions(articles, disambiguate_aliases(country_aliases(pages)))
