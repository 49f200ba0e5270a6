"""Independent, naive DuckDB SQL reference implementations of the exact corpus queries."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER alike AS keep_id, count(*) OVER alike AS group_size,
       doc_id = max(doc_id) OVER alike AS kept, sha256(folded) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT} AS folded FROM documents)
WINDOW alike AS (PARTITION BY folded)
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE
worded AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_WORD_PATTERN}) AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 1, 2)), lambda i: array_to_string(words[i:i + 2], ' ')
    )) AS shingle
    FROM worded WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

REPEATED_PASSAGES = f"""
WITH
worded AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS sequence
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
),
removed AS (
    SELECT DISTINCT doc_id, place + unnest(range(13)) AS place
    FROM (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY sequence))
),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (doc_id)
"""

_TERMS = rf"unnest(regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"

BENCHMARK_NEIGHBOURS = f"""
WITH
postings AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, {_TERMS} AS term FROM documents) GROUP BY ALL
),
lengths AS (
    SELECT doc_id, 25 + 75 * sum(tf) * count(*) OVER () // sum(sum(tf)) OVER () AS length_percent
    FROM postings GROUP BY doc_id
),
weights AS (
    SELECT term, floor(
        1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1))
    )::BIGINT AS weight
    FROM postings GROUP BY term
),
scores AS (
    SELECT item_id, doc_id,
           sum(weight * (1000000000 * tf // (1000 * tf + 8 * length_percent)))::BIGINT AS score
    FROM (SELECT item_id, {_TERMS} AS term FROM benchmark)
    JOIN weights USING (term) JOIN postings USING (term) JOIN lengths USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
