"""DuckDB SQL equivalents of the revision queries."""

from factatlas.queries.extraction_sql import (
    EXTRACTED_RECORDS,
    with_joined_languages,
    select_country_records,
)
from factatlas.queries.indexing_sql import (
    FACT_COLUMNS_SQL,
    build_documents_sql,
    unpivot_fields_sql,
    build_postings_sql,
    stringify_facts,
)

REVISIONS = """
    SELECT DISTINCT page_id, revision_id, edited_at, title,
           if(change_kind = 'delete', NULL, wikitext) AS wikitext
    FROM page_revisions
"""
LATEST_REVISIONS = f"""
    SELECT DISTINCT ON (page_id) * FROM ({REVISIONS}) ORDER BY edited_at DESC, revision_id DESC
"""

UPSERTED_RECORDS = f"""
    SELECT page_id, title, revision_id, {FACT_COLUMNS_SQL} FROM ({select_country_records(LATEST_REVISIONS)})
    UNION ALL
    SELECT page_id, title, NULL, {FACT_COLUMNS_SQL} FROM ({EXTRACTED_RECORDS})
    ANTI JOIN page_revisions USING (page_id)
"""
MERGED_RECORDS = with_joined_languages(UPSERTED_RECORDS)

UPDATED_POSTINGS = f"""
    SELECT field, term, doc_id, tf, dl, df FROM ({build_postings_sql(unpivot_fields_sql(build_documents_sql(UPSERTED_RECORDS)))})
"""

TITLE_SUMMARIES = f"""
    SELECT title, count(*) AS record_count, count(DISTINCT page_id) AS page_count,
           count(DISTINCT ({FACT_COLUMNS_SQL})) AS distinct_records,
           first(revision_id ORDER BY edited_at, revision_id) AS first_revision_id,
           last(revision_id ORDER BY edited_at, revision_id) AS last_revision_id
    FROM ({select_country_records(REVISIONS)}) GROUP BY title
"""

FACT_PERIODS = f"""
    WITH stated AS (
        SELECT page_id, revision_id, edited_at, fact, nullif(value, '') AS fact_value
        FROM (SELECT page_id, revision_id, edited_at, {FACT_COLUMNS_SQL} FROM ({REVISIONS})
              LEFT JOIN ({stringify_facts(select_country_records(REVISIONS))}) USING (page_id, revision_id, edited_at))
        UNPIVOT INCLUDE NULLS (value FOR fact IN ({FACT_COLUMNS_SQL}))
    ), runs AS (
        SELECT *, row_number() OVER history AS place, lead(edited_at) OVER history AS next_at,
               place - row_number() OVER (PARTITION BY page_id, fact, fact_value
                                          ORDER BY edited_at, revision_id) AS run
        FROM stated WINDOW history AS (PARTITION BY page_id, fact ORDER BY edited_at, revision_id)
    )
    SELECT page_id, fact, first(revision_id ORDER BY place) AS revision_id, fact_value,
           min(edited_at) AS valid_from, last(next_at ORDER BY place) AS valid_to,
           count(*) AS revisions
    FROM runs WHERE fact_value IS NOT NULL GROUP BY page_id, fact, fact_value, run
"""


def _unpivot_field_values(records: str) -> str:
    return f"""
        SELECT page_id, field, value, true AS present FROM ({stringify_facts(records)})
        UNPIVOT INCLUDE NULLS (value FOR field IN (title, {FACT_COLUMNS_SQL}))
    """


RECORD_DIFFERENCES = f"""
    SELECT page_id, field,
           CASE WHEN was.present IS NULL THEN 'added' WHEN now.present IS NULL THEN 'removed'
                ELSE 'changed' END AS page_change,
           was.value AS old_value, now.value AS new_value
    FROM ({_unpivot_field_values(EXTRACTED_RECORDS)}) was
    FULL JOIN ({_unpivot_field_values(UPSERTED_RECORDS)}) now USING (page_id, field)
    WHERE was.value IS DISTINCT FROM now.value
"""
