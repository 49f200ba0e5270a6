"""DuckDB SQL equivalents of the individual pipeline step queries."""

from factatlas.queries import extraction_sql as pages
from factatlas.queries import indexing_sql as index
from factatlas.queries.records_sql import number_by_title_sql
from factatlas.queries.search_sql import SAMPLE_HITS, SAMPLE_MATCHES

COMPLETE_PAGES = f"SELECT page_id, title FROM ({pages.ARTICLES})"
ALLOWED_TITLES = f"{COMPLETE_PAGES} WHERE {pages.EXCLUDED_BY} IS NULL"
PAGES_WITH_MARKER = f"{COMPLETE_PAGES} WHERE {pages.HAS_MARKER}"

ASSIGNMENT_PATTERN = rf"\|[ \t]*(?:{'|'.join(pages.FACT_PARAMS)})[ \t]*="
FACT_LINES_EXPR = pages.join_non_null(
    rf"regexp_extract_all(prepared, '{ASSIGNMENT_PATTERN}[^\n]*')", "\n"
)
LINES_WITHOUT_NAMES = f"""
    SELECT page_id, regexp_replace({FACT_LINES_EXPR}, '{ASSIGNMENT_PATTERN}', '', 'g') AS lines
    FROM ({pages.PREPARED_COUNTRIES})
"""


def _value_stage_sql(stage: str, result_expr: str) -> str:
    columns = f"page_id, param, occurrence, {stage}, {result_expr} AS result"
    return f"SELECT {columns} FROM ({pages.PARAMETER_VALUES})"


VALUES_WITHOUT_NOISE = _value_stage_sql(
    "raw_value", pages.strip_noise_templates("raw_value")
)
VALUES_WITHOUT_PUNCTUATION = _value_stage_sql(
    "raw_value", pages.strip_punctuation("raw_value")
)
VALUES_AS_NUMBERS = _value_stage_sql("cleaned", pages.parse_amount("cleaned"))

MERGED_VALUES = f"""
    SELECT page_id, param, {pages.text_fact("param")} AS merged
    FROM ({pages.PREPARED_COUNTRIES}), unnest({pages.FACT_PARAMS}) AS params(param)
"""


def _phrases_sql(phrases_expr: str) -> str:
    return f"SELECT page_id, {pages.join_non_null(phrases_expr)} AS phrases FROM ({pages.PREPARED_COUNTRIES})"


DISTINCT_PHRASES = _phrases_sql(pages.LANGUAGE_PHRASES)
SPECIFIC_PHRASES = _phrases_sql(pages.NAMED_LANGUAGES)


def _select_fact(column: str) -> str:
    return f"SELECT page_id, title, {column} FROM ({pages.EXTRACTED_RECORDS})"


NAMES = _select_fact("name")
CAPITALS = _select_fact("capital")
POPULATIONS = _select_fact("population")
AREAS = _select_fact("area")
GDPS = _select_fact("gdp")
CURRENCIES = _select_fact("currency")

FACTS_OF_ALL_ARTICLES = pages.with_joined_languages(f"""
    SELECT page_id, title, name, capital, currency, population, area, gdp, languages
    FROM ({pages.select_facts(pages.ARTICLES)})
""")


def _count_pages_by_title(records_sql: str) -> str:
    first_page_expr = "min(page_id) AS first_page_id"
    return f"SELECT title, count(*) AS record_count, {first_page_expr} FROM ({records_sql}) GROUP BY title"


PAGES_BY_TITLE = _count_pages_by_title("FROM country_records")
DUMP_PAGES_BY_TITLE = _count_pages_by_title(pages.EXTRACTED_RECORDS)
DUMP_RECORDS_BY_TITLE = number_by_title_sql(pages.EXTRACTED_RECORDS)
FIRST_RECORDS = pages.with_joined_languages(index.DEDUPLICATED_COUNTRIES)
RECORD_CONTENTS = f"""
    SELECT DISTINCT page_id, title, {index.CONTENT_EXPR} AS content
    FROM ({index.stringify_facts("FROM country_records")})
"""
ARTICLE_TOKENS = index.explode_tokens_sql(index.ARTICLE_FIELDS)
FIELD_LENGTHS = (
    f"SELECT field, n, tokens, avgdl FROM ({index.FIELD_STATISTICS}) WHERE n > 0"
)
SAVED_DICTIONARY = f"SELECT * EXCLUDE (idf) FROM ({index.TERM_STATISTICS})"

ALL_DOCUMENTS = f"SELECT doc_id, 1::DOUBLE AS score FROM ({index.DOCUMENTS})"
BOOSTED_MATCHES = f"SELECT doc_id, 2 * score AS score FROM ({SAMPLE_MATCHES})"
HIT_COUNT = f"SELECT count(*) AS hit_count FROM ({SAMPLE_HITS})"
HIT_DOCUMENTS = f"""
    SELECT doc_id, rank, score, {index.FIELD_COLUMNS_SQL}
    FROM ({SAMPLE_HITS}) JOIN ({index.DOCUMENTS}) USING (doc_id)
"""
HIT_CAPITALS = f"SELECT rank, doc_id, capital AS answer FROM ({HIT_DOCUMENTS})"
NON_EMPTY_CAPITALS = f"{HIT_CAPITALS} WHERE capital <> ''"
