"""Parse infobox parameters and derive usage statistics and population shares from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factatlas.functions import markup
from factatlas.functions.brackets import INFOBOX_START, extract_infobox_entries
from factatlas.functions.columns import with_optimizer_barrier
from factatlas.operators.articles import drop_duplicate_pages
from factatlas.skew.joins import lookup_join
from factatlas.sources.workspace import materialize

SHARE_PARAMS = ("religion", "ethnic_groups")
# Captures a percentage and the target of the link that follows it.
SHARE_PATTERN = r"([0-9]+(?:\.[0-9]+)?) ?% ?\[\[([^\]|]+)"


def _parse_infobox_entries(articles: DataFrame) -> DataFrame:
    """Parse the ``entries`` of each distinct article that has an infobox."""
    tail = F.regexp_extract(
        markup.preprocess_text("wikitext"), f"(?s){INFOBOX_START}.*", 0
    )
    return drop_duplicate_pages(
        articles.select("page_id", with_optimizer_barrier(tail).alias("tail"))
        .where(F.col("tail") != "")
        .select("page_id", extract_infobox_entries("tail").alias("entries"))
    )


def infobox_parameters(articles: DataFrame) -> DataFrame:
    """Return one row per named infobox parameter, keeping nested and multi-line values intact."""
    return _parse_infobox_entries(articles).select("page_id", F.inline("entries"))


def parameter_usage(parameters: DataFrame) -> DataFrame:
    """Compute usage statistics per infobox type and parameter from ``infobox_parameters`` rows."""
    parameters = materialize(parameters)
    group_keys = ["infobox_type", "param"]
    use_count = F.col("count")
    has_value = F.col("raw_value") != ""
    usage = (
        parameters.groupBy(*group_keys, "raw_value")
        .count()
        .groupBy(*group_keys)
        .agg(
            F.sum(use_count).alias("uses"),
            F.sum(F.when(has_value, 0).otherwise(use_count)).alias("empty_uses"),
            F.count_if(has_value).alias("distinct_values"),
            F.min(F.when(has_value, F.struct(-use_count, "raw_value")))[
                "raw_value"
            ].alias("top_value"),
        )
    )
    page_counts = parameters.groupBy(*group_keys).agg(
        F.count_distinct("page_id").alias("pages")
    )
    type_page_counts = (
        parameters.where(F.col("param_no") == 1)
        .groupBy("infobox_type")
        .agg(F.count_distinct("page_id").alias("type_pages"))
    )
    param_stats = materialize(usage.join(page_counts, group_keys))
    return lookup_join(param_stats, type_page_counts, ["infobox_type"], "param").select(
        *group_keys,
        "uses",
        "pages",
        "empty_uses",
        "distinct_values",
        "top_value",
        (F.col("pages") / F.col("type_pages")).alias("page_share"),
    )


def population_shares(
    articles: DataFrame, params: Sequence[str] = SHARE_PARAMS
) -> DataFrame:
    """Extract every percentage that is followed by a link, such as ``62% [[Cosexism]]``."""
    param_entries = F.array_sort(
        F.filter("entries", lambda entry: entry["param"] == F.col("param"))
    )
    # The pattern cannot match across a pipe, so it is a safe delimiter for a parameter's values.
    shares = F.regexp_extract_all(
        F.array_join(param_entries["raw_value"], "|"), F.lit(SHARE_PATTERN), 0
    )
    return (
        _parse_infobox_entries(articles)
        .withColumn("param", F.explode(F.lit(list(params))))
        .select("page_id", "param", F.posexplode(shares).alias("place", "share"))
        .select(
            "page_id",
            "param",
            (F.col("place") + 1).alias("entry_no"),
            F.regexp_extract("share", SHARE_PATTERN, 2).alias("group_name"),
            F.regexp_extract("share", SHARE_PATTERN, 1)
            .cast("double")
            .alias("share_percent"),
        )
    )
