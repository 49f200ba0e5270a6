"""DuckDB SQL reference for the indexing queries."""

from factatlas.queries.extraction_sql import PREPARED_ARTICLES, join_non_null

FACT_COLUMNS_SQL = "name, capital, population, area, gdp, currency, languages"
FIELD_COLUMNS_SQL = f"country_name, {FACT_COLUMNS_SQL}, content"


def lowercase_sql(text: str) -> str:
    """Return SQL that lowercases a string."""
    # DuckDB lowercases one character at a time, so apply the two Unicode special casing rules
    # (dotted capital I and final sigma) first.
    dotted_i_replaced = rf"replace({text}, 'İ', 'i' || chr(775))"
    return rf"lower(regexp_replace({dotted_i_replaced}, '([\p{{Lu}}\p{{Ll}}])Σ(\PL|$)', '\1ς\2', 'g'))"


def tokens(text: str) -> str:
    """Return SQL that splits a string into a list of tokens."""
    word_pattern = r"[\p{L}\p{M}\p{N}_]+"
    return f"regexp_extract_all({lowercase_sql(text)}, '{word_pattern}(?:[''.]{word_pattern})*')"


def _format_decimal(number: str) -> str:
    # From 2^33 up, a double is not accurate to six decimals, so use its shortest representation.
    shortest_repr = f"try_cast({number}::VARCHAR AS DECIMAL(38, 6))"
    rounded = f"try_cast(printf('%.6f', {number}) AS DECIMAL(38, 6))"
    return f"rtrim(rtrim(if(abs({number}) < 2 ** 33, {rounded}, {shortest_repr})::VARCHAR, '0'), '.')"


def stringify_facts(records: str) -> str:
    """Return SQL that converts the fact columns to strings."""
    numeric_exprs = (
        f"{_format_decimal(fact)} AS {fact}" for fact in ("population", "area", "gdp")
    )
    return f"""
        SELECT * REPLACE ({", ".join(numeric_exprs)}, {join_non_null("languages", " ")} AS languages)
        FROM ({records})
    """


def deduplicate_by_title_sql(records: str) -> str:
    """Return SQL that deduplicates records by title, keeping the lowest page ID."""
    return f"SELECT DISTINCT ON (title) * FROM ({records}) ORDER BY page_id"


CONTENT_EXPR = join_non_null(f"[nullif(f, '') FOR f IN [{FACT_COLUMNS_SQL}]]", " ")


def build_documents_sql(records: str) -> str:
    """Return SQL that builds search documents from records."""
    return f"""
        SELECT page_id AS doc_id, title AS country_name, {FACT_COLUMNS_SQL}, {CONTENT_EXPR} AS content
        FROM ({stringify_facts(deduplicate_by_title_sql(records))})
    """


def unpivot_fields_sql(documents: str) -> str:
    """Return SQL that unpivots documents into one row per non-null field."""
    return f"SELECT doc_id, field, value FROM ({documents}) UNPIVOT (value FOR field IN ({FIELD_COLUMNS_SQL}))"


def explode_tokens_sql(fields: str) -> str:
    """Return SQL that explodes fields into one row per token."""
    return f"""
        SELECT doc_id, field, (generate_subscripts(terms, 1) - 1)::INT AS pos, unnest(terms) AS term
        FROM (SELECT doc_id, field, {tokens("value")} AS terms FROM ({fields}))
    """


def build_postings_sql(fields: str) -> str:
    """Return SQL that builds postings with the statistics required for BM25."""
    return f"""
        SELECT *, ln(1 + (n - df + 0.5) / (df + 0.5)) AS idf, field_tokens / n AS avgdl
        FROM (
            SELECT *, (sum(tf) OVER (PARTITION BY field, doc_id))::BIGINT AS dl,
                   count(*) OVER (PARTITION BY field, term) AS df,
                   count(DISTINCT doc_id) OVER (PARTITION BY field) AS n,
                   sum(tf) OVER (PARTITION BY field) AS field_tokens
            FROM (SELECT field, term, doc_id, count(*) AS tf, list(pos ORDER BY pos) AS positions
                  FROM ({explode_tokens_sql(fields)}) GROUP BY ALL)
        )
    """


DEDUPLICATED_COUNTRIES = deduplicate_by_title_sql("FROM country_records")
DOCUMENTS = build_documents_sql("FROM country_records")
DOCUMENT_FIELDS = unpivot_fields_sql(DOCUMENTS)
FIELD_TOKENS = explode_tokens_sql(DOCUMENT_FIELDS)
COUNTRY_INDEX = build_postings_sql(DOCUMENT_FIELDS)

ARTICLE_FIELDS = f"""
    SELECT page_id AS doc_id, 'content' AS field, prepared AS value FROM ({PREPARED_ARTICLES})
"""
ARTICLE_INDEX = build_postings_sql(ARTICLE_FIELDS)

POSTINGS = f"""
    SELECT field, term, doc_id, tf, dl, array_to_string(positions, ',') AS positions
    FROM ({COUNTRY_INDEX})
"""

TERM_STATISTICS = f"""
    SELECT field, term, df, sum(tf)::BIGINT AS total_tf, idf FROM ({COUNTRY_INDEX}) GROUP BY ALL
"""

FIELD_STATISTICS = f"""
    SELECT field,
           (SELECT count(*) FROM ({DOCUMENT_FIELDS}) f WHERE f.field = fields.field) AS stored_docs,
           count(DISTINCT doc_id) AS n, count(DISTINCT term) AS terms, count(term) AS postings,
           coalesce(sum(tf), 0)::BIGINT AS tokens, max(avgdl) AS avgdl, max(dl) AS max_dl
    FROM unnest(string_split('{FIELD_COLUMNS_SQL}', ', ')) AS fields(field)
    LEFT JOIN ({COUNTRY_INDEX}) USING (field)
    GROUP BY field
"""

INDEXED_DOCUMENTS = f"""
    SELECT doc_id, country_name, content, count(DISTINCT field) AS indexed_fields,
           count(term) AS postings, coalesce(sum(tf), 0)::BIGINT AS tokens
    FROM ({DOCUMENTS}) LEFT JOIN ({COUNTRY_INDEX}) USING (doc_id)
    GROUP BY ALL
"""

ARTICLE_DICTIONARY = f"""
    SELECT term, df, sum(tf)::BIGINT AS total_tf, max(tf) AS max_tf,
           first(doc_id ORDER BY tf DESC, doc_id) AS top_doc_id
    FROM ({ARTICLE_INDEX}) GROUP BY ALL
"""
