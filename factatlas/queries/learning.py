"""Queries that train machine learning models and return their predictions and metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factatlas.learning import gdp, page_classifier, peers, ranker, related_terms
from factatlas.learning.outcome import ModelResult
from factatlas.operators.articles import drop_duplicate_pages_with_text
from factatlas.operators.documents import DEFAULT_FIELD, article_documents
from factatlas.queries import inputs
from factatlas.search.batch import keyword_terms
from factatlas.search.ranking import top_matches_for_terms
from factatlas.search.single import fetch_documents
from factatlas.sources.tables import read_table
from factatlas.sources.workspace import materialize, new_scratch_path


def _run_page_classifier(spark: SparkSession, tables: str) -> ModelResult:
    labels = read_table(spark, tables, "page_labels")
    model_dir = new_scratch_path(spark, "classifier")
    return page_classifier.classify_pages(
        inputs.load_articles(spark, tables), labels, model_dir
    )


def classify_country_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the probability that each article is the main page of a country."""
    return _run_page_classifier(spark, tables).predictions


def page_classifier_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report held-out precision, recall and F1 for the classifier and the rule-based filter."""
    return _run_page_classifier(spark, tables).report


def _run_reranker(spark: SparkSession, tables: str) -> ModelResult:
    index = inputs.build_country_index(spark, tables)
    model_dir = new_scratch_path(spark, "ranker")
    judgments = read_table(spark, tables, "relevance_judgments")
    return ranker.rerank_test_queries(index, judgments, model_dir)


def learn_to_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Rerank the judged countries of each held-out query with a learning-to-rank model."""
    return _run_reranker(spark, tables).predictions


def ranker_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report mean NDCG on held-out queries for the reranker and the BM25 baseline."""
    return _run_reranker(spark, tables).report


def impute_gdp(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each country's GDP from the others, to impute missing values and detect outliers."""
    return gdp.predict_gdp(inputs.records(spark, tables))


def cluster_countries(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster countries by size into eight peer groups."""
    return peers.peer_groups(inputs.records(spark, tables))


def _expand_saved_searches(spark: SparkSession, tables: str) -> DataFrame:
    docs = article_documents(
        drop_duplicate_pages_with_text(inputs.load_articles(spark, tables))
    )
    query_terms = keyword_terms(inputs.saved_searches(spark, tables))
    term_vectors = related_terms.build_term_vectors(docs, DEFAULT_FIELD)
    return related_terms.expand_query_terms(
        query_terms, related_terms.find_related_terms(term_vectors, query_terms)
    )


def learn_related_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Expand each saved search into weighted terms: its own, plus terms used in similar ways."""
    column_mapping = {
        "query_id": "search_id",
        "boost": "weight",
        "origin": "related_to",
    }
    return (
        _expand_saved_searches(spark, tables)
        .drop("field")
        .withColumnsRenamed(column_mapping)
    )


def search_with_related_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 150 articles per saved search after query expansion with related terms."""
    expanded_terms = materialize(
        _expand_saved_searches(spark, tables).drop("origin", "similarity")
    )
    index = inputs.build_article_index(
        spark, tables, expanded_terms.withColumnRenamed("term", "query")
    )
    return fetch_documents(
        top_matches_for_terms(index, expanded_terms), index.docs
    ).select(F.col("query_id").alias("search_id"), "rank", "doc_id", "title", "score")
