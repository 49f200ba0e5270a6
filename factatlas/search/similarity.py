"""More-like-this search that uses each document as a query."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factatlas.functions.columns import hash_key
from factatlas.operators.documents import DEFAULT_FIELD
from factatlas.operators.index import Index
from factatlas.operators.indexing import postings_with_df
from factatlas.search.ranking import top_matches_for_terms
from factatlas.skew.joins import lookup_join
from factatlas.sources.workspace import materialize


def _select_rarest_shared_terms(index: Index, max_terms: int) -> DataFrame:
    """Select each document's ``max_terms`` rarest terms that also occur in another document."""
    terms_by_frequency = F.sort_array(F.collect_list(F.struct("df", "term")))["term"]
    return materialize(
        postings_with_df(index)
        .where(F.col("df") > 1)
        .groupBy("doc_id")
        .agg(F.slice(terms_by_frequency, 1, max_terms).alias("terms"))
        .withColumn("query_id", hash_key("terms"))
    )


def find_similar_documents(
    index: Index, max_terms: int = 3, k: int = 5, field: str = DEFAULT_FIELD
) -> DataFrame:
    """Return each document's ``k`` most similar documents, by BM25 on its rarest shared terms.

    Documents with the same rarest terms share one query, which avoids pairwise comparisons
    within large groups of similar documents.
    """
    index = index.in_field(field)
    doc_queries = _select_rarest_shared_terms(index, max_terms)
    queries = doc_queries.dropDuplicates(["query_id"]).select(
        "query_id",
        F.lit(field).alias("field"),
        F.explode("terms").alias("term"),
        F.lit(1).alias("boost"),
    )
    # Fetch one extra hit, because a document may match itself.
    hits_by_query = (
        top_matches_for_terms(index, queries, k + 1)
        .groupBy("query_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "doc_id", "score"))).alias(
                "hits"
            )
        )
    )
    neighbors = F.slice(
        F.filter("hits", lambda hit: hit["doc_id"] != F.col("doc_id")), 1, k
    )
    return (
        lookup_join(doc_queries, hits_by_query, ["query_id"], "doc_id")
        .select("doc_id", F.posexplode_outer(neighbors).alias("before", "hit"))
        .where(F.isnotnull("hit"))
        .select(
            "doc_id",
            (F.col("before") + 1).alias("rank"),
            F.col("hit.doc_id").alias("similar_doc_id"),
            "hit.score",
        )
    )
