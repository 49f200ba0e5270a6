"""Approximate statistics from mergeable sketches, which shuffle kilobytes instead of every term."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factatlas.functions.columns import with_optimizer_barrier
from factatlas.functions.markup import preprocess_text
from factatlas.functions.text import tokens
from factatlas.operators.records import select_numeric_facts
from factatlas.schemas import NUMERIC_FACTS
from factatlas.sources.tables import single_row_df

# 2^14 registers give a standard error of about 0.8%.
VOCABULARY_SKETCH_BITS = 14
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
QUANTILE_ACCURACY = 10_000
# Per-task sketches are first merged into this many groups, so no single task merges them all.
MERGE_GROUPS = 64


def _with_words(articles: DataFrame) -> DataFrame:
    grouped = articles.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
    return grouped.withColumn(
        "words", with_optimizer_barrier(tokens(preprocess_text("wikitext")))
    )


def estimate_vocabulary_sizes(articles: DataFrame) -> DataFrame:
    """Count articles, tokens, terms and postings in deduplicated articles, per ``ns`` and overall.

    Only the distinct term count needs a sketch; postings are counted within each article.
    """
    exploded_terms = F.posexplode_outer(F.array_distinct("words"))
    is_first_row = F.zeroifnull("place") == 0
    scopes = F.array(F.col("ns").cast("string"), F.lit("all"))
    default_total_row = single_row_df(articles.sparkSession).select(
        F.lit("all").alias("scope")
    )
    return (
        _with_words(articles)
        # Compute the length before exploding, or every row would carry a copy of the token array.
        .withColumn("length", F.size("words"))
        .select("ns", "merge_group", "length", exploded_terms.alias("place", "term"))
        .groupBy("ns", "merge_group")
        .agg(
            F.count_if(is_first_row).alias("articles"),
            F.sum(F.when(is_first_row, F.col("length"))).alias("tokens"),
            F.hll_sketch_agg("term", VOCABULARY_SKETCH_BITS).alias("terms"),
            F.count("term").alias("postings"),
        )
        .withColumn("scope", F.explode(scopes))
        .unionByName(default_total_row, allowMissingColumns=True)
        .groupBy("scope")
        .agg(
            F.sum("articles").alias("articles"),
            F.sum("tokens").alias("tokens"),
            F.hll_sketch_estimate(F.hll_union_agg("terms", True)).alias("approx_terms"),
            F.sum("postings").alias("approx_postings"),
        )
        .fillna(0)
    )


def estimate_frequent_terms(articles: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return all terms with at least ``min_share`` of the tokens, and none with under half of it.

    A frequent-items sketch with m counters has an error below 4/m of all tokens. It is sized for
    an error of ``min_share / 4``, and the reporting threshold is ``0.75 * min_share``.
    """
    num_counters = F.lit(round(16 / min_share))
    max_terms = F.lit(round(2 / min_share))
    sketch = F.call_function("approx_top_k_accumulate", F.col("term"), num_counters)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    top_terms = F.call_function("approx_top_k_estimate", merged_sketch, max_terms)
    return (
        _with_words(articles)
        .select("merge_group", F.explode("words").alias("term"))
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), F.count("*").alias("tokens"))
        # A global merge fails on empty input; with a grouping key, it yields no rows instead.
        .groupBy(F.col("tokens") > 0)
        .agg(top_terms.alias("top"), F.sum("tokens").alias("total_tokens"))
        .select(F.inline("top").alias("term", "approx_count"), "total_tokens")
        .where(F.col("approx_count") >= 0.75 * min_share * F.col("total_tokens"))
    )


def estimate_fact_quantiles(
    records: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the countries' valid population, area and GDP values."""
    fractions = [percentile / 100 for percentile in percentiles]
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "cuts")
    return (
        select_numeric_facts(records)
        .unpivot([], list(NUMERIC_FACTS), "fact", "value")
        .where(F.isnotnull("value"))
        .groupBy("fact")
        .agg(
            F.percentile_approx("value", fractions, QUANTILE_ACCURACY).alias("cuts"),
            F.count("*").alias("value_count"),
        )
        .select(
            "fact",
            F.explode(by_percentile).alias("percentile", "approx_value"),
            "value_count",
        )
    )
