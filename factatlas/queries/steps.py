"""Queries that expose each intermediate step of the pipeline, from wiki page to search answer.

Use them to debug a wrong answer: each returns the output of a single transformation, so the
faulty step can be isolated without modifying a job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factatlas.functions import markup, values
from factatlas.operators import (
    articles,
    cleaning,
    documents,
    extraction,
    indexing,
    records,
)
from factatlas.operators.articles import (
    drop_duplicate_pages,
    drop_duplicate_pages_with_text,
)
from factatlas.operators.index import Index
from factatlas.profiles import COUNTRY
from factatlas.queries import inputs
from factatlas.queries.search import SAMPLE_QUERY
from factatlas.search import answers, requests, single
from factatlas.sources import index_files, record_files
from factatlas.sources.workspace import materialize, new_scratch_path


def _select_distinct_titles(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", "title").distinct()


def drop_incomplete(spark: SparkSession, tables: str) -> DataFrame:
    """Return the pages that have both a title and text."""
    return _select_distinct_titles(
        articles.drop_incomplete(inputs.pages(spark, tables))
    )


def exclude_titles(spark: SparkSession, tables: str) -> DataFrame:
    """Return the articles that pass the title rule of the country filter."""
    return _select_distinct_titles(
        articles.exclude_titles(inputs.load_articles(spark, tables))
    )


def require_marker(spark: SparkSession, tables: str) -> DataFrame:
    """Return the articles that pass the marker rule of the country filter."""
    return _select_distinct_titles(
        articles.require_marker(inputs.load_articles(spark, tables))
    )


def _load_country_texts(spark: SparkSession, tables: str) -> DataFrame:
    texts = inputs.load_country_articles(spark, tables).withColumn(
        "text", markup.preprocess_text("wikitext")
    )
    return texts.select("page_id", "text")


def strip_param_names(spark: SparkSession, tables: str) -> DataFrame:
    """Return each country article's fact assignment lines with the parameter names removed."""
    assignments = values.extract_assignment_lines("text", COUNTRY.params)
    lines = drop_duplicate_pages(
        _load_country_texts(spark, tables).select("page_id", assignments.alias("lines"))
    )
    return cleaning.strip_param_names(lines, "lines")


def _apply_value_stage(spark: SparkSession, tables: str, stage: str) -> DataFrame:
    param_values = extraction.parameter_values(
        inputs.load_country_articles(spark, tables)
    )
    return param_values.selectExpr(
        "page_id", "param", "occurrence", stage, f"{stage} AS result"
    )


def strip_noise(spark: SparkSession, tables: str) -> DataFrame:
    """Return each raw fact value with formatting templates removed."""
    return cleaning.strip_noise(
        _apply_value_stage(spark, tables, "raw_value"), "result"
    )


def strip_punctuation(spark: SparkSession, tables: str) -> DataFrame:
    """Return each raw fact value with brackets, commas and emphasis markup removed."""
    return cleaning.strip_punctuation(
        _apply_value_stage(spark, tables, "raw_value"), "result"
    )


def parse_quantity(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each cleaned fact value as a number, including the values of text parameters."""
    return cleaning.parse_quantity(
        _apply_value_stage(spark, tables, "cleaned"), "result"
    )


def merge_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Clean and concatenate all values of each fact parameter per country article."""
    param_values = extraction.values_by_parameter(
        inputs.load_country_articles(spark, tables)
    )
    return cleaning.merge_matches(
        param_values.withColumnRenamed("raw_values", "merged"), "merged"
    )


def _extract_language_phrases(spark: SparkSession, tables: str) -> DataFrame:
    phrases = values.extract_language_phrases("text").alias("phrases")
    return drop_duplicate_pages(
        _load_country_texts(spark, tables).select("page_id", phrases)
    )


def distinct_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Return the distinct language phrases of each country article, including generic ones."""
    phrases = cleaning.distinct_matches(
        _extract_language_phrases(spark, tables), "phrases"
    )
    return inputs.stringify_array_column(phrases, "phrases")


def drop_generic_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Return the languages of each country article, even if it has no languages parameter."""
    phrases = cleaning.drop_generic_languages(
        _extract_language_phrases(spark, tables), "phrases"
    )
    return inputs.stringify_array_column(phrases, "phrases")


def extract_name(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the common name from each country article."""
    return drop_duplicate_pages(
        extraction.extract_name(inputs.load_country_articles(spark, tables))
    )


def extract_capital(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the capital from each country article."""
    return drop_duplicate_pages(
        extraction.extract_capital(inputs.load_country_articles(spark, tables))
    )


def extract_population(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the population from each country article."""
    return drop_duplicate_pages(
        extraction.extract_population(inputs.load_country_articles(spark, tables))
    )


def extract_area(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the area from each country article."""
    return drop_duplicate_pages(
        extraction.extract_area(inputs.load_country_articles(spark, tables))
    )


def extract_gdp(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the GDP from each country article."""
    return drop_duplicate_pages(
        extraction.extract_gdp(inputs.load_country_articles(spark, tables))
    )


def extract_currency(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the currency from each country article."""
    return drop_duplicate_pages(
        extraction.extract_currency(inputs.load_country_articles(spark, tables))
    )


def extract_records(spark: SparkSession, tables: str) -> DataFrame:
    """Extract country facts from all articles, to inspect those the country filter rejects."""
    return inputs.stringify_array_column(
        drop_duplicate_pages(
            extraction.extract_records(inputs.load_articles(spark, tables))
        )
    )


def _select_title_summary(entries: DataFrame) -> DataFrame:
    return entries.select(
        "title", "record_count", F.col("page_id").alias("first_page_id")
    )


def group_by_title(spark: SparkSession, tables: str) -> DataFrame:
    """Return the record count and first page ID for each title."""
    numbered_records = records.group_by_title(inputs.records(spark, tables))
    return _select_title_summary(records.title_entries(numbered_records))


def _write_dump_records(spark: SparkSession, tables: str) -> str:
    path = new_scratch_path(spark, "records")
    dump_records = materialize(inputs.load_dump_records(spark, tables))
    record_files.write_records(records.group_by_title(dump_records), path)
    return path


def write_records(spark: SparkSession, tables: str) -> DataFrame:
    """Write the dump's records and return a summary of the written entries, one per title."""
    entries = record_files.read_title_entries(spark, _write_dump_records(spark, tables))
    return _select_title_summary(entries)


def read_records(spark: SparkSession, tables: str) -> DataFrame:
    """Return the dump's records after a write/read round trip."""
    return inputs.flatten_title_groups(
        record_files.read_records(spark, _write_dump_records(spark, tables))
    )


def first_per_title(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate records by title, keeping the one that gets indexed."""
    return inputs.stringify_array_column(
        records.first_per_title(inputs.records(spark, tables))
    )


def add_content(spark: SparkSession, tables: str) -> DataFrame:
    """Return the catch-all ``content`` field of every distinct record, indexed or not."""
    with_content = documents.add_content(
        drop_duplicate_pages(inputs.records(spark, tables))
    )
    return with_content.select("page_id", "title", "content")


def to_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Unpivot the search documents to one row per stored field."""
    return documents.to_fields(inputs.documents(spark, tables))


def tokenize(spark: SparkSession, tables: str) -> DataFrame:
    """Tokenize each article's preprocessed text the same way as the full-text index."""
    docs = documents.article_documents(
        drop_duplicate_pages_with_text(inputs.load_articles(spark, tables))
    )
    return indexing.tokenize(documents.to_fields(docs, inputs.CONTENT_ONLY))


def index_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Return the per-field document count and average length used by BM25."""
    return indexing.index_stats(indexing.build_postings(to_fields(spark, tables)))


def _save_and_load_index(spark: SparkSession, tables: str) -> Index:
    path = inputs.save_country_index(spark, tables, documents.COUNTRY_FIELDS)
    return index_files.read_index(spark, path)


def write_index(spark: SparkSession, tables: str) -> DataFrame:
    """Write the index and return the stored postings."""
    return inputs.stringify_array_column(
        _save_and_load_index(spark, tables).postings.drop("bucket"), "positions", ","
    )


def read_index(spark: SparkSession, tables: str) -> DataFrame:
    """Return the term dictionary read back from the saved index."""
    return _save_and_load_index(spark, tables).term_stats.drop("bucket")


def search_all(spark: SparkSession, tables: str) -> DataFrame:
    """Return every searchable document using a match-all query."""
    return single.search_all(inputs.build_country_index(spark, tables))


def boost_hits(
    spark: SparkSession, tables: str, query: str = SAMPLE_QUERY, weight: float = 2.0
) -> DataFrame:
    """Return all matches of a query, before the top-k limit, with scores scaled by ``weight``."""
    index = inputs.build_country_index(spark, tables)
    return single.boost_hits(single.search_terms(index, query), weight)


def _search_top_hits(index: Index, query: str) -> DataFrame:
    return single.top_hits(single.search_terms(index, query)).drop("hit_count")


def top_hits(spark: SparkSession, tables: str, query: str = SAMPLE_QUERY) -> DataFrame:
    """Return the top 150 matches of a query."""
    return _search_top_hits(inputs.build_country_index(spark, tables), query)


def count_hits(
    spark: SparkSession, tables: str, query: str = SAMPLE_QUERY
) -> DataFrame:
    """Return the hit count reported for a query."""
    return single.count_hits(top_hits(spark, tables, query))


def fetch_documents(
    spark: SparkSession, tables: str, query: str = SAMPLE_QUERY
) -> DataFrame:
    """Return the top hits of a query with all their stored fields."""
    index = inputs.build_country_index(spark, tables)
    return single.fetch_documents(_search_top_hits(index, query), index.docs)


def project_answer(
    spark: SparkSession, tables: str, query: str = SAMPLE_QUERY, flag: str = "-cap"
) -> DataFrame:
    """Return the top hits of a query with the field selected by ``flag``, even if it is empty."""
    answers_df = requests.project_answer(fetch_documents(spark, tables, query), flag)
    return answers_df.select("rank", "doc_id", "answer")


def drop_empty_answers(
    spark: SparkSession, tables: str, query: str = SAMPLE_QUERY, flag: str = "-cap"
) -> DataFrame:
    """Return the non-empty answers that are shown to the user."""
    return requests.drop_empty_answers(project_answer(spark, tables, query, flag))


def search_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Answer all plain requests directly from the records, without a saved index."""
    return answers.search_batch(
        inputs.build_country_index(spark, tables), inputs.requests(spark, tables)
    )
