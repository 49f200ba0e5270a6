"""Explicit schemas for all readers. Inference would cost an extra scan and mistype unusual values."""

TEXT_FACTS = ("name", "capital", "currency")
NUMERIC_FACTS = ("population", "area", "gdp")
FACTS = ("name", "capital", "population", "area", "gdp", "currency", "languages")

FACT_COLUMNS_DDL = (
    "name STRING, capital STRING, population DOUBLE, area DOUBLE, gdp DOUBLE, "
    "currency STRING, languages ARRAY<STRING>"
)

RECORDS_SCHEMA = f"page_id BIGINT, title STRING, {FACT_COLUMNS_DDL}"

# Columns that identify a record's position within its title group.
GROUP_COLUMNS = ("title", "record_no", "record_count")

TITLES_SCHEMA = f"title STRING, record_count BIGINT, page_id BIGINT, {FACT_COLUMNS_DDL}"

AUDIT_SCHEMA = """
    file_name STRING, pages BIGINT, damaged BIGINT, incomplete BIGINT, excluded_title BIGINT,
    no_marker BIGINT, records BIGINT, facts BIGINT
"""

PAGES_SCHEMA = """
    id BIGINT, title STRING, ns INT, redirect STRUCT<_title STRING>,
    revision STRUCT<id BIGINT, timestamp TIMESTAMP, text STRUCT<_value STRING>>
"""

REVISIONS_SCHEMA = """
    revision_id BIGINT, page_id BIGINT, title STRING, ns INT, change_kind STRING,
    edited_at TIMESTAMP, received_at TIMESTAMP, wikitext STRING
"""

REQUESTS_SCHEMA = """
    request_id BIGINT, session_id BIGINT, requested_at TIMESTAMP, received_at TIMESTAMP,
    input_line STRING
"""

# Read schemas for the input tables of the named queries, limited to the columns that are read.
TABLE_SCHEMAS = {
    "wiki_pages": PAGES_SCHEMA,
    "page_revisions": REVISIONS_SCHEMA,
    "dump_fragments": "file_name STRING, seq BIGINT, raw_xml STRING",
    "country_records": RECORDS_SCHEMA,
    "record_lines": "line_id BIGINT, file_name STRING, line_no BIGINT, raw_line STRING",
    "search_requests": REQUESTS_SCHEMA,
    "saved_searches": "search_id BIGINT, query_text STRING",
    "relevance_judgments": "query_text STRING, page_id BIGINT, grade INT, fold STRING",
    "page_labels": "page_id BIGINT, is_country INT, fold STRING",
    "documents": "doc_id BIGINT, text STRING",
}
