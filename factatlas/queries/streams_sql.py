"""Batch queries in DuckDB SQL that define the expected results of the streaming queries."""

from factatlas.queries.extraction_sql import (
    with_joined_languages,
    select_country_records,
    with_prepared,
)
from factatlas.queries.indexing_sql import tokens
from factatlas.queries.revisions_sql import LATEST_REVISIONS, REVISIONS
from factatlas.queries.search_sql import ANSWERS, HIT_COUNTS, PARSED_REQUESTS

CURRENT_RECORDS = with_joined_languages(select_country_records(LATEST_REVISIONS))

CURRENT_DICTIONARY = f"""
    SELECT term, count(DISTINCT page_id) AS df, count(*) AS total_tf
    FROM (SELECT page_id, unnest({tokens("prepared")}) AS term
          FROM ({with_prepared(LATEST_REVISIONS)}))
    GROUP BY term
"""

ALERTS = f"""
    WITH texts AS MATERIALIZED (
        SELECT page_id, revision_id, edited_at, list_distinct({tokens("prepared")}) AS held
        FROM ({with_prepared(REVISIONS)})
    )
    SELECT search_id, page_id, first(revision_id ORDER BY edited_at, revision_id) first_revision_id,
           min(edited_at) AS first_edited_at, count(*) AS matching_revisions
    FROM texts, (SELECT search_id, {tokens("query_text")} AS wanted FROM saved_searches)
    WHERE len(wanted) > 0 AND list_has_all(held, wanted)
    GROUP BY search_id, page_id
"""

REPLIES = f"""
    SELECT request_id,
           CASE WHEN status <> 'ok' THEN status WHEN NOT plain THEN 'not_plain'
                WHEN doc_id IS NULL THEN 'no_answer' ELSE 'answered' END AS status,
           hit_count, doc_id, answer, score
    FROM ({PARSED_REQUESTS})
    LEFT JOIN ({HIT_COUNTS}) USING (request_id)
    LEFT JOIN (SELECT DISTINCT ON (request_id) request_id, doc_id, answer, score
               FROM ({ANSWERS}) ORDER BY rank) USING (request_id)
"""

REQUESTS_WITH_DELAY = """
    SELECT DISTINCT *, (epoch_us(received_at) - epoch_us(requested_at)) / 1e6 AS delay
    FROM search_requests
"""

HOURLY_TRAFFIC = f"""
    SELECT to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour_start,
           coalesce(answer_field, 'none') AS answer_field, count(*) AS requests,
           count(*) FILTER (plain) AS plain_requests,
           count(*) FILTER (status IN ('empty', 'unknown_flag', 'no_query')) AS errors,
           max(delay) AS max_delay_seconds
    FROM ({REQUESTS_WITH_DELAY}) JOIN ({PARSED_REQUESTS}) USING (request_id)
    GROUP BY ALL
"""

VISITS = f"""
    SELECT session_id, min(requested_at) AS started_at, max(requested_at) AS ended_at,
           count(*) AS requests, count(*) FILTER (input_line = '-exit') > 0 AS exited
    FROM (
        SELECT *, count(*) FILTER (gap > 1800e6)
                  OVER (PARTITION BY session_id ORDER BY requested_at) AS visit
        FROM (
            SELECT *, epoch_us(requested_at) - epoch_us(
                lag(requested_at) OVER (PARTITION BY session_id ORDER BY requested_at)) AS gap
            FROM ({REQUESTS_WITH_DELAY}) WHERE session_id IS NOT NULL AND delay <= 86400
        )
    )
    GROUP BY session_id, visit
"""
