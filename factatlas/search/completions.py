"""Search autocomplete: the top indexed terms for each typed prefix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factatlas.operators.documents import DEFAULT_FIELD
from factatlas.operators.index import Index
from factatlas.skew.topk import top_k_per_group
from factatlas.sources.store import Layout, Store
from factatlas.sources.workspace import materialize, scratch_scope

MAX_COMPLETIONS = 5
TABLE_NAME = "completions"


def _count_sessions_per_term(index: Index, requests: DataFrame) -> DataFrame:
    """Count distinct ``sessions`` per ``term``, so repeats within a session cannot boost a term."""
    terms = F.explode(index.analyser.tokens("query")).alias("term")
    session_terms = requests.where(F.col("plain")).select(terms, "session_id")
    return session_terms.groupBy("term").agg(
        F.count_distinct("session_id").alias("sessions")
    )


def build_completion_table(
    index: Index, requests: DataFrame, k: int = MAX_COMPLETIONS
) -> DataFrame:
    """Return the top ``k`` content terms and their ``rank`` for each prefix (``typed``).

    Terms are ordered by the number of ``sessions`` in the parsed requests, then by ``df``, both
    descending, then alphabetically. ``candidates`` is the total number of terms with that prefix.
    """
    terms = materialize(
        index.in_field(DEFAULT_FIELD)
        .term_stats.join(_count_sessions_per_term(index, requests), "term", "left")
        .select("term", F.zeroifnull("sessions").alias("sessions"), "df")
    )
    prefix_lengths = F.explode(F.sequence(F.lit(1), F.length("term")))
    candidates = terms.withColumn("typed", prefix_lengths).withColumn(
        "typed", F.left("term", "typed")
    )
    # Single-letter prefixes are heavily skewed. Both steps reduce their rows before the shuffle.
    top_terms = top_k_per_group(
        candidates, ["typed"], [F.desc("sessions"), F.desc("df"), "term"], k
    )
    counts = candidates.groupBy("typed").agg(F.count("*").alias("candidates"))
    return top_terms.join(counts, "typed").select(
        "typed", "rank", *terms.columns, "candidates"
    )


def write_completions(
    index: Index, requests: DataFrame, path: str, k: int = MAX_COMPLETIONS
) -> None:
    """Build and overwrite the completion table, sorted by prefix for lookups by ``complete``."""
    store = Store(index.spark, path)
    with scratch_scope(index.spark):
        table = materialize(build_completion_table(index, requests, k))
        store.replace(
            TABLE_NAME,
            table.repartitionByRange("typed"),
            Layout(sort_by=["typed", "rank"]),
        )
    store.publish()


def read_completions(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest completion table from ``path``."""
    return Store(spark, path).read(TABLE_NAME)


def complete(completions: DataFrame, partial_query: str) -> DataFrame:
    """Return the completions for the last word of ``partial_query``, ignoring case."""
    return completions.where(
        F.col("typed") == F.lower(F.lit(partial_query.rpartition(" ")[2]))
    )
