"""Range searches on population, area and GDP, using numeric rather than lexicographic order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factatlas.functions.text import is_finite
from factatlas.operators.records import first_per_title
from factatlas.schemas import NUMERIC_FACTS
from factatlas.search import forms
from factatlas.search.ranking import TOP_K
from factatlas.skew.joins import lookup_join
from factatlas.skew.windows import OrderedGroups
from factatlas.sources.workspace import materialize

# Tie-breakers that sort a boundary row before or after documents with the same amount.
BEFORE, DOCUMENT, AFTER = -1, 0, 1


def _unpivot_numeric_facts(records: DataFrame) -> DataFrame:
    return (
        first_per_title(records.select("page_id", "title", *NUMERIC_FACTS))
        .unpivot(
            F.col("page_id").alias("doc_id"), list(NUMERIC_FACTS), "field", "amount"
        )
        .where(is_finite("amount"))
        .withColumn("side", F.lit(DOCUMENT))
    )


def _build_boundary_rows(queries: DataFrame) -> DataFrame:
    """Build two rows per range that enclose exactly its matches in descending amount order."""
    parsed_bounds = forms.parse_range_bounds("query")

    def build_boundary(name: str, inclusive_side: int) -> Column:
        side = F.when(parsed_bounds[f"with_{name}"], inclusive_side).otherwise(
            -inclusive_side
        )
        amount = parsed_bounds[name].try_cast("double")
        return F.struct(
            amount.alias("amount"), side.alias("side"), F.lit(name).alias("bound")
        )

    boundaries = F.inline(
        F.array(build_boundary("high", BEFORE), build_boundary("low", AFTER))
    )
    range_queries = forms.filter_by_syntax(queries, forms.NUMERIC_RANGE)
    return range_queries.select(
        "query_id", forms.extract_field_name().alias("field"), boundaries
    )


def numeric_range_hits(
    records: DataFrame, queries: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Return the top ``k`` hits by amount and ``total_matches`` per query like ``gdp:[10 TO 20}``.

    Documents and boundary rows are sorted together once. A running document count then maps each
    range to an interval of positions, which avoids joining ranges to all of their matches.
    """
    is_document = F.col("side") == DOCUMENT
    combined = materialize(
        _unpivot_numeric_facts(records).unionByName(
            _build_boundary_rows(queries), allowMissingColumns=True
        )
    )
    with_positions = materialize(
        OrderedGroups.of(combined, ["field"], [F.desc("amount"), "side", "doc_id"])
        .with_running_sum(is_document.cast("int"), "place", total="documents")
        .result()
    )
    start, end = (
        F.max(F.when(F.col("bound") == name, F.col("place")))
        for name in ("high", "low")
    )
    ranks = F.sequence(F.lit(1), F.least("total_matches", F.lit(k)).cast("int"))
    hit_positions = (
        with_positions.where(~is_document)
        .groupBy("query_id", "field")
        .agg(start.alias("ahead"), (end - start).alias("total_matches"))
        .where(F.col("total_matches") > 0)
        .withColumn("rank", F.explode(ranks))
        .withColumn("place", F.col("ahead") + F.col("rank"))
    )
    documents = with_positions.where(is_document).select(
        "field", "place", "doc_id", "amount"
    )
    return lookup_join(hit_positions, documents, ["field", "place"], "query_id").select(
        "query_id", "rank", "doc_id", "amount", "total_matches"
    )
