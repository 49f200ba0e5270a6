"""Learning to rank: rerank a query's candidates with a model trained on relevance judgments.

BM25 on the catch-all field cannot distinguish a match in a country's name from one in its list of
languages, or a large country from a tiny one. A linear model over such features can.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factatlas.functions.text import distinct_tokens
from factatlas.learning.outcome import ModelResult
from factatlas.operators.index import TERM_KEY, Index
from factatlas.schemas import FACTS, NUMERIC_FACTS
from factatlas.search.batch import keyword_terms
from factatlas.search.bm25 import round_score, get_posting_lists, add_term_weights
from factatlas.search.evaluation import (
    compute_dcg_by,
    aggregate_judgments,
    assign_query_splits,
)
from factatlas.search.ranking import QUERY_DOC_KEY
from factatlas.skew.joins import lookup_join, prefilter_by_key_hash
from factatlas.skew.windows import OrderedGroups
from factatlas.sources.tables import save_table
from factatlas.sources.workspace import materialize

MATCHED_FIELDS = ("country_name", "name", "capital", "currency", "languages", "content")
REGULARIZATION = 0.001


def _build_match_features(words: Column) -> Column:
    """Return a field's match indicator and the fractions of query and field tokens that match."""
    overlap = F.array_size(F.array_intersect("asked", words))
    overlap_ratios = (
        F.try_divide(overlap, F.array_size(terms)) for terms in ("asked", words)
    )
    return F.array(F.signum(overlap), *overlap_ratios)


def _build_features() -> Column:
    """Build the features for a document and the query tokens in ``asked``. Nulls become 0."""
    tokens_by_field = F.transform(F.array(*MATCHED_FIELDS), distinct_tokens)
    features = F.concat(
        F.array("bm25"),
        F.flatten(F.transform(tokens_by_field, _build_match_features)),
        F.transform(F.array(*FACTS), lambda fact: (fact != "").cast("double")),
        F.transform(
            F.array(*NUMERIC_FACTS), lambda value: F.log1p(value.try_cast("double"))
        ),
    )
    return F.transform(features, F.zeroifnull)


def _graded_pairs_with_bm25(index: Index, judgments: DataFrame) -> DataFrame:
    """Return graded query-document pairs with ``is_test`` and ``bm25`` (0 if no term matches)."""
    pairs = aggregate_judgments(judgments)
    queries = assign_query_splits(pairs).drop("judged_pairs")
    clauses = materialize(
        add_term_weights(index, keyword_terms(queries, analyser=index.analyser))
    )
    clauses_by_query = clauses.groupBy("query_id").agg(
        F.collect_list(F.struct(*TERM_KEY, "weight")).alias("clauses")
    )
    graded = pairs.where(F.isnotnull("gain")).select(*QUERY_DOC_KEY, "gain")
    group_cols = [*QUERY_DOC_KEY, "query", "is_test", "gain"]
    return (
        lookup_join(
            graded,
            queries.join(clauses_by_query, "query_id", "left"),
            ["query_id"],
            "doc_id",
        )
        .select(*group_cols, F.inline_outer("clauses"))
        .join(
            prefilter_by_key_hash(get_posting_lists(index), clauses, TERM_KEY),
            ["doc_id", *TERM_KEY],
            "left",
        )
        .groupBy(group_cols)
        .agg(
            round_score(F.zeroifnull(F.sum(F.col("weight") * F.col("impact")))).alias(
                "bm25"
            )
        )
    )


def _build_examples(index: Index, judgments: DataFrame) -> DataFrame:
    """Build one row with ``features`` per graded pair of query and indexed document."""
    pairs = _graded_pairs_with_bm25(index, judgments)
    featurized = materialize(
        pairs.join(index.docs, "doc_id")
        .withColumn("asked", distinct_tokens("query"))
        .select(*pairs.columns, _build_features().alias("signals"))
    )
    return featurized.withColumn("features", array_to_vector(F.col("signals")))


def _with_score(examples: DataFrame, model_path: str) -> DataFrame:
    training = examples.where(~F.col("is_test"))
    min_gain, max_gain = training.agg(F.min("gain"), F.max("gain")).first()
    if min_gain == max_gain:
        return examples.withColumn("score", F.col("bm25"))
    estimator = LinearRegression(
        labelCol="gain", predictionCol="score", regParam=REGULARIZATION
    )
    estimator.fit(training).save(model_path)
    return LinearRegressionModel.load(model_path).transform(examples)


def _evaluate_holdout(scored: DataFrame) -> DataFrame:
    """Return a single row with the mean NDCG of the model ranking and of the BM25 ranking."""
    return (
        compute_dcg_by(scored, "gain", "ideal")
        .join(compute_dcg_by(scored, "score", "model"), "query_id")
        .join(compute_dcg_by(scored, "bm25", "bm25"), "query_id")
        .agg(
            F.count("*").alias("test_queries"),
            F.avg(F.try_divide("model", "ideal")).alias("model_ndcg"),
            F.avg(F.try_divide("bm25", "ideal")).alias("bm25_ndcg"),
        )
    )


def rerank_test_queries(
    index: Index, judgments: DataFrame, output_dir: str
) -> ModelResult:
    """Fit on the training queries, save the model, then reload it and rank the test pairs.

    A query is held out if any of its judgments is in the test split. The ``model`` and ``report``
    are written to ``output_dir``, which must be new. If all training grades are equal, no model is
    fitted and the score falls back to BM25.
    """
    scored = _with_score(_build_examples(index, judgments), f"{output_dir}/model")
    score_cols = ["gain", "bm25", "score"]
    test_pairs = materialize(
        scored.where(F.col("is_test")).select(*QUERY_DOC_KEY, "query", *score_cols)
    )
    ranked = (
        OrderedGroups.of(test_pairs, ["query_id"], [F.desc("score"), "doc_id"])
        .with_row_number("rank", size="pairs")
        .result()
        .select(
            F.col("query").alias("query_text"),
            "doc_id",
            *score_cols,
            F.col("rank").cast("int"),
        )
    )
    return ModelResult(
        ranked, save_table(_evaluate_holdout(test_pairs), f"{output_dir}/report")
    )
