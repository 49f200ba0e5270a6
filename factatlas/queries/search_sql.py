"""Brute-force DuckDB SQL equivalents of the search queries, with no document pruning."""

from factatlas.queries.extraction_sql import ARTICLES, EXTRACTED_RECORDS, join_non_null
from factatlas.queries.indexing_sql import (
    ARTICLE_FIELDS,
    ARTICLE_INDEX,
    DEDUPLICATED_COUNTRIES,
    COUNTRY_INDEX,
    DOCUMENT_FIELDS,
    DOCUMENTS,
    build_documents_sql,
    unpivot_fields_sql,
    build_postings_sql,
    tokens,
)

PARSED_REQUESTS = r"""
    SELECT request_id, flag, query, answer_field,
           CASE WHEN flag IS NULL THEN 'empty' WHEN line = '-exit' THEN 'exit'
                WHEN answer_field IS NULL THEN 'unknown_flag' WHEN query IS NULL THEN 'no_query'
                ELSE 'ok' END AS status,
           status = 'ok' AND query = translate(query, '+!(){}[]^"~*?:\/&|', '')
               AND len([p FOR p IN string_split(query, ' ')
                        IF p IN ('AND', 'OR', 'NOT') OR p LIKE '-%']) = 0 AS plain
    FROM (
        SELECT DISTINCT request_id, nullif(input_line, '') AS line,
               string_split(line, ' ')[1] AS flag,
               nullif(trim(line[length(flag) + 2:], ' '), '') AS query,
               MAP {'': 'country_name', '-country': 'country_name', '-cap': 'capital',
                    '-curr': 'currency', '-lang': 'languages', '-gdp': 'gdp', '-area': 'area',
                    '-pop': 'population', '-all': 'content'}[flag] AS answer_field
        FROM search_requests
    )
"""
PLAIN_REQUESTS = f"SELECT * FROM ({PARSED_REQUESTS}) WHERE plain"
CONTENT_INDEX = f"SELECT * FROM ({COUNTRY_INDEX}) WHERE field = 'content'"
CONTENT_TERMS = f"SELECT DISTINCT term, df FROM ({CONTENT_INDEX})"

WORD_PATTERN = r"[\pL\pN]+"


def bm25(k1: str = "1.2", b: str = "0.75") -> str:
    """Build the SQL expression for the BM25 score of a single posting."""
    return f"idf * tf / (tf + {k1} * (1 - {b} + {b} * dl / avgdl))"


def _filter_requests_by_syntax(syntax_pattern: str, has_words: bool = True) -> str:
    has_operator_expr = (
        r"regexp_matches(query, '(^|[^\pL\pN])(AND|OR|NOT)($|[^\pL\pN])')"
    )
    return f"""
        SELECT request_id, query FROM ({PARSED_REQUESTS})
        WHERE status = 'ok' AND regexp_full_match(query, '{syntax_pattern}')
              AND NOT ({has_words} AND {has_operator_expr})
    """


def _top_k_sql(hits: str, key: str = "request_id", k: int = 150) -> str:
    return f"""
        SELECT {key},
               (row_number() OVER (PARTITION BY {key} ORDER BY score DESC, doc_id))::INT AS rank,
               * EXCLUDE ({key})
        FROM (SELECT * REPLACE (round(score::DOUBLE, 6) AS score) FROM ({hits}))
        QUALIFY rank <= {k}
    """


def _sum_scores_sql(
    terms: str, index: str, key: str = "request_id", weight: str = "1"
) -> str:
    return f"""
        SELECT {key}, doc_id, sum({weight} * {bm25()}) AS score
        FROM ({terms}) NATURAL JOIN ({index}) GROUP BY ALL
    """


def _keyword_hits(
    queries: str, index: str, key: str = "request_id", k: int = 150
) -> str:
    terms = f"SELECT {key}, unnest({tokens('query')}) AS term FROM ({queries})"
    return _top_k_sql(_sum_scores_sql(terms, index, key), key, k)


def all_matches_sql(query: str, index: str) -> str:
    """Build SQL for all matches of a single query, with unrounded scores."""
    terms = f"SELECT 0 AS request_id, unnest({tokens(repr(query))}) AS term"
    return _sum_scores_sql(terms, index)


def top_hits_sql(query: str, index: str) -> str:
    """Build SQL for the top-ranked hits of a single query."""
    return (
        f"SELECT rank, doc_id, score FROM ({_top_k_sql(all_matches_sql(query, index))})"
    )


DUMP_DOCUMENTS = build_documents_sql(EXTRACTED_RECORDS)
DUMP_INDEX = f"SELECT * FROM ({build_postings_sql(unpivot_fields_sql(DUMP_DOCUMENTS))}) WHERE field = 'content'"
DUMP_ANSWERS = f"""
    SELECT rank, doc_id, country_name, capital AS answer, score, count(*) OVER () AS hit_count
    FROM ({top_hits_sql("zorvel", DUMP_INDEX)}) JOIN ({DUMP_DOCUMENTS}) USING (doc_id)
    QUALIFY answer <> ''
"""

UNFILTERED_ANSWERS = f"""
    SELECT request_id, rank, doc_id, country_name, value AS answer, score,
           count(*) OVER (PARTITION BY request_id) AS hit_count
    FROM ({_keyword_hits(PLAIN_REQUESTS, CONTENT_INDEX)})
    JOIN (SELECT request_id, answer_field AS field FROM ({PLAIN_REQUESTS})) USING (request_id)
    JOIN ({DOCUMENTS}) USING (doc_id)
    LEFT JOIN ({DOCUMENT_FIELDS}) USING (doc_id, field)
"""
ANSWERS = f"SELECT * FROM ({UNFILTERED_ANSWERS}) WHERE answer <> ''"

HIT_COUNTS = f"""
    SELECT request_id, count(rank) AS hit_count, count(nullif(answer, '')) AS shown_count
    FROM ({PLAIN_REQUESTS}) LEFT JOIN ({UNFILTERED_ANSWERS}) USING (request_id) GROUP BY ALL
"""

SAMPLE_MATCHES = all_matches_sql("Zorvel crown, port CROWN", CONTENT_INDEX)
SAMPLE_HITS = top_hits_sql("Zorvel crown, port CROWN", CONTENT_INDEX)
TERM_HITS = f"""
    SELECT rank, doc_id, country_name, score FROM ({SAMPLE_HITS}) JOIN ({DOCUMENTS}) USING (doc_id)
"""

COMMON_WORD_HITS = f"""
    SELECT rank, doc_id, country_name, score
    FROM ({top_hits_sql("language", CONTENT_INDEX)}) JOIN ({DOCUMENTS}) USING (doc_id)
"""

POSTING_WEIGHTS = f"SELECT doc_id, term, {bm25()} AS weight FROM ({CONTENT_INDEX})"

TERM_TRIGRAMS = f"""
    SELECT DISTINCT ('^' || term || '$')[place:place + 2] AS trigram, term, df
    FROM (SELECT *, unnest(range(1, length(term) + 1)) AS place FROM ({CONTENT_TERMS}))
"""

FIELD_QUERY_TERMS = f"""
    SELECT request_id, split_part(query, ':', 1) AS field,
           unnest({tokens("split_part(query, ':', 2)")}) AS term
    FROM ({_filter_requests_by_syntax(rf"[a-z_]+:({WORD_PATTERN}|\( *{WORD_PATTERN}( +{WORD_PATTERN})* *\))")})
"""
FIELD_HITS = _top_k_sql(_sum_scores_sql(FIELD_QUERY_TERMS, COUNTRY_INDEX))

BOOLEAN_HITS = _top_k_sql(f"""
    SELECT request_id, doc_id, sum({bm25()}) AS score
    FROM (
        SELECT request_id, piece[1] AS sign, {tokens("piece")}[1] AS term,
               count(*) FILTER (piece[1] = '+') OVER (PARTITION BY request_id) AS required
        FROM (SELECT *, unnest(regexp_split_to_array(query, ' +')) AS piece
              FROM ({_filter_requests_by_syntax(f"[-+]?{WORD_PATTERN}( +[-+]?{WORD_PATTERN})*")}) WHERE regexp_matches(query, '[-+]'))
    )
    JOIN ({CONTENT_INDEX}) USING (term)
    GROUP BY request_id, doc_id
    HAVING count(*) FILTER (sign = '+') = max(required) AND count(*) FILTER (sign = '-') = 0
""")

BOOSTED_TERM_PATTERN = rf"{WORD_PATTERN}(\^[0-9]+(\.[0-9]+)?)?"
BOOSTED_TERMS = f"""
    SELECT request_id, {tokens("piece")}[1] AS term,
           coalesce(string_split(piece, '^')[2]::DOUBLE, 1) AS weight
    FROM (SELECT *, unnest(regexp_split_to_array(query, ' +')) AS piece
          FROM ({_filter_requests_by_syntax(f"{BOOSTED_TERM_PATTERN}( +{BOOSTED_TERM_PATTERN})*")}) WHERE contains(query, '^'))
"""
BOOSTED_HITS = _top_k_sql(
    _sum_scores_sql(BOOSTED_TERMS, CONTENT_INDEX, weight="weight")
)


def _phrase_matches_sql(queries: str, index: str, key: str) -> str:
    return f"""
        SELECT {key}, doc_id, tf AS occurrences, first_pos, {bm25()} AS score, length
        FROM (
            SELECT {key}, doc_id, dl, avgdl, length, count(*) AS tf, max(idf) AS idf,
                   min(start)::INT AS first_pos
            FROM (
                SELECT {key}, doc_id, dl, avgdl, length, pos - place + 1 AS start, sum(idf) AS idf
                FROM (SELECT {key}, len(words) AS length, generate_subscripts(words, 1) AS place,
                             unnest(words) AS term
                      FROM (SELECT {key}, {tokens("query")} AS words FROM ({queries})))
                JOIN (SELECT *, unnest(positions) AS pos FROM ({index})) USING (term)
                GROUP BY ALL HAVING count(*) = length
            )
            GROUP BY ALL
        )
    """


PHRASE_REQUESTS = _filter_requests_by_syntax('"[^"]*"', has_words=False)
PHRASE_HITS = _top_k_sql(f"""
    SELECT request_id, doc_id, score
    FROM ({_phrase_matches_sql(PHRASE_REQUESTS, CONTENT_INDEX, "request_id")})
""")


def _constant_hits(requests: str, predicate: str) -> str:
    return _top_k_sql(f"""
        SELECT DISTINCT request_id, doc_id, 1 AS score
        FROM ({requests}) JOIN ({COUNTRY_INDEX}) USING (field) WHERE {predicate}
    """)


WILDCARD_HITS = _constant_hits(
    rf"""
    SELECT *, 'content' AS field FROM ({_filter_requests_by_syntax(rf"{WORD_PATTERN}[*?][\pL\pN*?]*", has_words=False)})
    """,
    "term LIKE translate(lower(query), '*?', '%_')",
)

REGEX_HITS = _constant_hits(
    f"""
    WITH valid AS MATERIALIZED (
        SELECT *, 'content' AS field FROM ({_filter_requests_by_syntax("/[^/]+/", has_words=False)})
        WHERE try(regexp_matches('', query[2:-2])) IS NOT NULL
    )
    FROM valid
    """,
    "regexp_full_match(term, query[2:-2])",
)

SUBSTRING_HITS = _constant_hits(
    f"""
    SELECT *, 'content' AS field, {tokens("query")}[1] AS word FROM ({_filter_requests_by_syntax(r"[\pL\pN]{3,}")})
    """,
    "contains(term, word) AND term <> word",
)


def _parse_ranges_sql(field_pattern: str, bound_pattern: str) -> str:
    range_pattern = (
        rf"{field_pattern}([\[{{])({bound_pattern}) TO ({bound_pattern})([\]}}])"
    )
    return f"""
        SELECT request_id, coalesce(nullif(r.field, ''), 'content') AS field, lower(r.low) AS low,
               lower(r.high) AS high, r.opening = '[' AS with_low, r.closing = ']' AS with_high
        FROM (SELECT *, regexp_extract(query, '{range_pattern}',
                                       ['field', 'opening', 'low', 'high', 'closing']) AS r
              FROM ({_filter_requests_by_syntax(range_pattern, has_words=False)}))
    """


RANGE_HITS = _constant_hits(
    _parse_ranges_sql("(?:([a-z_]+):)?", r"[\pL\pN.]+"),
    "if(with_low, term >= low, term > low) AND if(with_high, term <= high, term < high)",
)

NUMERIC_RANGE_HITS = rf"""
    SELECT request_id,
           (row_number() OVER (PARTITION BY request_id ORDER BY amount DESC, page_id))::INT AS rank,
           page_id AS doc_id, amount, count(*) OVER (PARTITION BY request_id) AS total_matches
    FROM ({_parse_ranges_sql("(population|area|gdp):", r"[0-9]+(?:\.[0-9]+)?")})
    JOIN (FROM ({DEDUPLICATED_COUNTRIES}) UNPIVOT (amount FOR field IN (population, area, gdp))) USING (field)
    WHERE isfinite(amount)
          AND if(with_low, amount >= low::DOUBLE, amount > low::DOUBLE)
          AND if(with_high, amount <= high::DOUBLE, amount < high::DOUBLE)
    QUALIFY rank <= 150
"""


def _to_single_byte_chars(text_expr: str) -> str:
    alphabet_expr = "string_split(word || term, '')"
    encoded_char_expr = f"chr(list_position({alphabet_expr}, c))"
    return f"array_to_string([{encoded_char_expr} FOR c IN string_split({text_expr}, '')], '')"


# DuckDB computes edit distance in bytes, so remap non-ASCII words to single-byte characters first.
EDIT_DISTANCE_EXPR = f"""
    CASE WHEN abs(length(word) - length(term)) > 2 THEN 3
         WHEN strlen(word || term) = length(word || term) THEN levenshtein(word, term)
         ELSE levenshtein({_to_single_byte_chars("word")}, {_to_single_byte_chars("term")}) END
"""

FUZZY_TERMS = f"""
    SELECT request_id, term
    FROM (
        SELECT *, {EDIT_DISTANCE_EXPR} AS distance
        FROM (SELECT *, {tokens("query")}[1] AS word FROM ({_filter_requests_by_syntax(f"{WORD_PATTERN}~[012]?")})),
             ({CONTENT_TERMS})
    )
    WHERE distance <= coalesce(try_cast(query[-1] AS INT), 2)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY distance, term) <= 50
"""
FUZZY_HITS = _top_k_sql(_sum_scores_sql(FUZZY_TERMS, CONTENT_INDEX))

ALL_EXCEPT_HITS = _top_k_sql(rf"""
    SELECT request_id, doc_id, 1 AS score
    FROM (SELECT *, {tokens("query")} AS excluded FROM ({_filter_requests_by_syntax(rf"\*:\*( +-{WORD_PATTERN})*")})),
         (SELECT doc_id, {tokens("content")} AS held FROM ({DOCUMENTS}))
    WHERE NOT list_has_any(excluded, held)
""")

SAVED_SEARCHES = "SELECT search_id, query_text AS query FROM saved_searches"

ARTICLE_HITS = f"""
    SELECT search_id, rank, doc_id, title, score
    FROM ({_keyword_hits(SAVED_SEARCHES, ARTICLE_INDEX, "search_id")})
    JOIN ({ARTICLES}) ON page_id = doc_id
"""

ARTICLE_PHRASE_HITS = f"""
    SELECT * EXCLUDE (length, words),
           array_to_string(words[greatest(first_pos - 4, 1):first_pos + length + 5], ' ') AS snippet
    FROM ({_top_k_sql(_phrase_matches_sql(SAVED_SEARCHES, ARTICLE_INDEX, "search_id"), "search_id")})
    JOIN (SELECT doc_id, {tokens("value")} AS words FROM ({ARTICLE_FIELDS})) USING (doc_id)
"""


def unspaced_hits(fields: str, searches: str) -> str:
    """Build SQL for the top hits when queries and fields may contain unsegmented CJK text."""

    def segment_cjk(text_expr: str) -> str:
        token_pattern = r"[\p{Han}\p{Hiragana}]|[\p{Katakana}ー]+"
        return rf"regexp_replace({text_expr}, '{token_pattern}', ' \0 ', 'g')"

    query_words = f"""
        SELECT search_id, generate_subscripts(pieces, 1) AS word_no,
               {segment_cjk("unnest(pieces)")} AS query
        FROM (SELECT search_id, string_split(query, ' ') AS pieces FROM ({searches}))
    """
    index = build_postings_sql(
        f"SELECT doc_id, field, {segment_cjk('value')} AS value FROM ({fields})"
    )
    matches = _phrase_matches_sql(query_words, index, "search_id, word_no")
    doc_scores = (
        f"SELECT search_id, doc_id, sum(score) AS score FROM ({matches}) GROUP BY ALL"
    )
    return _top_k_sql(doc_scores, "search_id")


CORPUS_HITS = top_hits_sql(
    "ther thon des",
    build_postings_sql("SELECT doc_id, 'text' AS field, text AS value FROM documents"),
)

CURRENCY_FACETS = f"""
    SELECT query,
           (row_number() OVER (PARTITION BY query ORDER BY matches DESC, currency))::INT AS rank,
           currency, matches, total_matches
    FROM (
        SELECT query, currency, count(DISTINCT doc_id) AS matches,
               (sum(matches) OVER (PARTITION BY query))::BIGINT AS total_matches
        FROM (SELECT DISTINCT query, unnest({tokens("query")}) AS term FROM ({PLAIN_REQUESTS}))
        JOIN ({CONTENT_INDEX}) USING (term) JOIN ({DOCUMENTS}) USING (doc_id)
        GROUP BY query, currency
    )
    WHERE currency <> '' QUALIFY rank <= 10
"""

RAREST_TERMS = f"""
    SELECT doc_id AS own_id, term FROM ({CONTENT_INDEX}) WHERE df > 1
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY df, term) <= 3
"""
SIMILARITY_CANDIDATES = f"FROM ({_sum_scores_sql(RAREST_TERMS, CONTENT_INDEX, 'own_id')}) WHERE doc_id <> own_id"
SIMILAR_COUNTRIES = f"""
    SELECT own_id AS doc_id, rank, doc_id AS similar_doc_id, score
    FROM ({_top_k_sql(SIMILARITY_CANDIDATES, "own_id", 5)})
"""

SPELLING_SUGGESTIONS = f"""
    SELECT DISTINCT ON (word) word, requests, term AS suggestion,
           if(term IS NULL, NULL, {EDIT_DISTANCE_EXPR})::INT AS distance, df
    FROM (
        SELECT word, count(DISTINCT request_id) AS requests
        FROM (SELECT request_id, unnest({tokens("query")}) AS word FROM ({PLAIN_REQUESTS}))
        ANTI JOIN ({CONTENT_TERMS}) ON word = term GROUP BY word
    )
    LEFT JOIN ({CONTENT_TERMS}) ON {EDIT_DISTANCE_EXPR} <= 2
    ORDER BY distance, df DESC, term
"""

QUERY_COMPLETIONS = f"""
    SELECT typed,
           (row_number() OVER (PARTITION BY typed ORDER BY sessions DESC, df DESC, term))::INT
               AS rank,
           term, sessions, df, count(*) OVER (PARTITION BY typed) AS candidates
    FROM (
        SELECT unnest([term[:n + 1] FOR n IN range(length(term))]) AS typed, term, df,
               coalesce(searchers, 0) AS sessions
        FROM ({CONTENT_TERMS})
        LEFT JOIN (
            SELECT term, count(DISTINCT session_id) AS searchers
            FROM (SELECT session_id, unnest({tokens("query")}) AS term
                  FROM ({PLAIN_REQUESTS}) JOIN search_requests USING (request_id))
            GROUP BY term
        ) USING (term)
    )
    QUALIFY rank <= 5
"""

QUERY_LOG = f"""
    WITH asked AS MATERIALIZED (
        SELECT {tokens("query")} AS words, count(DISTINCT request_id) AS requests,
               count(DISTINCT session_id) AS sessions, min(requested_at) AS first_at,
               max(requested_at) AS last_at
        FROM ({PLAIN_REQUESTS}) JOIN search_requests USING (request_id) GROUP BY ALL
    ), known AS (
        SELECT words, count(DISTINCT term) AS known_terms
        FROM (SELECT words, unnest(words) AS term FROM asked) JOIN ({CONTENT_TERMS}) USING (term)
        GROUP BY words
    )
    SELECT {join_non_null("words", " ")} AS normal_query, requests, sessions, first_at, last_at,
           len(list_distinct(words)) - coalesce(known_terms, 0) AS unknown_terms,
           known_terms IS NOT NULL AS has_hits
    FROM asked LEFT JOIN known USING (words)
"""


def _ranking_quality_sql(param_grid: str) -> str:
    scores = f"""
        SELECT query_text, k1, b, doc_id, sum({bm25("k1", "b")}) AS score
        FROM (SELECT query_text, k1, b, unnest({tokens("query_text")}) AS term FROM judged)
        JOIN ({CONTENT_INDEX}) USING (term) GROUP BY ALL
    """
    return f"""
        WITH gains AS MATERIALIZED (
            SELECT query_text, page_id AS doc_id, avg(grade) AS gain,
                   row_number() OVER (PARTITION BY query_text ORDER BY gain DESC) AS ideal_rank
            FROM relevance_judgments WHERE grade BETWEEN 0 AND 3 GROUP BY query_text, page_id
        ), judged AS MATERIALIZED (
            SELECT query_text, k1, b, count(*) AS judged_pairs,
                   sum(gain / log2(ideal_rank + 1)) FILTER (ideal_rank <= 10) AS ideal
            FROM gains, ({param_grid}) GROUP BY ALL
        )
        SELECT query_text, k1, b, judged_pairs,
               coalesce(sum(gain / log2(rank + 1)), 0) / nullif(max(ideal), 0) AS ndcg,
               coalesce(1 / min(rank) FILTER (gain >= 2), 0) AS reciprocal_rank
        FROM judged
        LEFT JOIN ({_top_k_sql(scores, "query_text, k1, b", 10)}) USING (query_text, k1, b)
        LEFT JOIN gains USING (query_text, doc_id)
        GROUP BY ALL
    """


RANKING_QUALITY = f"SELECT * EXCLUDE (k1, b) FROM ({_ranking_quality_sql('SELECT 1.2 AS k1, 0.75 AS b')})"

BM25_PARAM_GRID = """
    SELECT k1::DOUBLE AS k1, b::DOUBLE AS b
    FROM unnest([0.6, 1.2, 2.0]) AS first(k1), unnest([0, 0.4, 0.75, 1]) AS second(b)
"""
TUNED_PARAMETERS = f"""
    SELECT k1, b, round(avg(ndcg) FILTER (NOT is_test), 6) AS train_ndcg,
           round(avg(ndcg) FILTER (is_test), 6) AS test_ndcg,
           row_number() OVER (ORDER BY train_ndcg DESC NULLS LAST, k1, b) = 1 AS chosen
    FROM ({BM25_PARAM_GRID})
    LEFT JOIN ({_ranking_quality_sql(BM25_PARAM_GRID)}) USING (k1, b)
    LEFT JOIN (SELECT query_text, bool_or(fold = 'test') AS is_test
               FROM relevance_judgments GROUP BY ALL) USING (query_text)
    GROUP BY k1, b
"""
