"""Reports on country records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factatlas.functions.text import rendered
from factatlas.operators.records import select_numeric_facts
from factatlas.schemas import FACTS, NUMERIC_FACTS
from factatlas.skew.joins import lookup_join, prefilter_by_key_hash
from factatlas.skew.windows import OrderedGroups
from factatlas.sources.workspace import materialize


def find_title_conflicts(records: DataFrame) -> DataFrame:
    """Find titles whose records disagree on a fact, with the indexed and most frequent values."""
    # Most titles have a single page, so filter them out before rendering their facts.
    shared_titles = materialize(
        records.groupBy("title")
        .agg((F.min("page_id") < F.max("page_id")).alias("is_shared"))
        .where(F.col("is_shared"))
    )
    has_value = F.col("value") != ""
    most_frequent_first = F.when(has_value, F.struct(-F.col("uses"), "first_page"))
    return (
        prefilter_by_key_hash(records, shared_titles, ["title"])
        .select("title", "page_id", *(rendered(fact).alias(fact) for fact in FACTS))
        .distinct()
        .unpivot(["title", "page_id"], list(FACTS), "fact", "value")
        .groupBy("title", "fact", "value")
        .agg(F.count("*").alias("uses"), F.min("page_id").alias("first_page"))
        .groupBy("title", "fact")
        .agg(
            F.sum("uses").alias("records"),
            F.count_if(has_value).alias("distinct_values"),
            F.min_by("value", "first_page").alias("indexed_value"),
            F.min_by("value", most_frequent_first).alias("top_value"),
        )
        .where(F.col("distinct_values") > 1)
    )


def country_groups() -> Column:
    """Build (``group_kind``, ``group_name``) structs for a country's currency and languages."""

    def make_group(kind: str, name: Column) -> Column:
        return F.struct(F.lit(kind).alias("group_kind"), name.alias("group_name"))

    languages = F.array_distinct(F.coalesce("languages", F.array()))
    language_groups = F.transform(languages, lambda name: make_group("language", name))
    groups = F.array_prepend(language_groups, make_group("currency", F.col("currency")))
    return F.filter(groups, lambda group: group["group_name"] != "")


def compute_group_totals(records: DataFrame) -> DataFrame:
    """Aggregate country count, population, area and GDP by currency and by language."""
    population = F.col("population")
    largest_first = F.when(population.isNotNull(), F.struct(-population, "doc_id"))
    return (
        select_numeric_facts(records, "currency", "languages")
        .select("doc_id", *NUMERIC_FACTS, F.inline(country_groups()))
        .groupBy("group_kind", "group_name")
        .agg(
            F.count("*").alias("countries"),
            *(F.sum(fact).alias(fact) for fact in NUMERIC_FACTS),
            F.min_by("doc_id", largest_first).alias("largest_doc_id"),
        )
    )


def rank_by_measures(records: DataFrame) -> DataFrame:
    """Rank countries by population, area, GDP, density and GDP per capita.

    Ties share a rank and leave gaps. A plain window would run in only five tasks, one per measure,
    so ranks come from a running sum of the counts of distinct amounts, computed in slices.
    """
    ratios = {
        "density": F.col("population") / F.col("area"),
        "gdp_per_capita": F.col("gdp") / F.col("population"),
    }
    amounts = materialize(
        select_numeric_facts(records)
        .withColumns(ratios)
        .unpivot(["doc_id", "title"], [*NUMERIC_FACTS, *ratios], "measure", "amount")
        .where(F.isnotnull("amount"))
    )
    amount_counts = materialize(amounts.groupBy("measure", "amount").count())
    ranks = (
        OrderedGroups.of(amount_counts, ["measure"], [F.desc("amount")])
        .with_running_sum(F.col("count"), "last_place", total="ranked_count")
        .result()
        .withColumn("rank", F.col("last_place") - F.col("count") + 1)
    )
    return lookup_join(amounts, ranks, ["measure", "amount"], "doc_id").select(
        "measure", "doc_id", "title", "amount", "rank", "ranked_count"
    )
