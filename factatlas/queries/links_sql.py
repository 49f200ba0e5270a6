"""DuckDB SQL equivalents of the link queries."""

from factatlas.queries.extraction_sql import (
    ARTICLES,
    EXTRACTED_RECORDS,
    PAGES,
    PREPARED_ARTICLES,
    SETTLEMENT_RECORDS,
    VERDICT,
)
from factatlas.queries.indexing_sql import ARTICLE_FIELDS, explode_tokens_sql


def _normalize_titles(titles_expr: str) -> str:
    return rf"""
        SELECT page_id, upper(name[1]) || name[2:] AS target
        FROM (SELECT page_id, trim(regexp_replace(written, '[_\s\v]+', ' ', 'g'), ' ') AS name
              FROM (SELECT page_id, unnest({titles_expr}) AS written FROM ({PREPARED_ARTICLES})))
        WHERE name <> ''
    """


LINK_TARGETS_EXPR = r"""
    [regexp_extract(l, '^[^|#]*') FOR l IN regexp_extract_all(prepared, '\[\[([^\[\]]*)\]\]', 1)]
"""
TEMPLATE_NAMES_EXPR = r"regexp_extract_all(prepared, '\{\{([^{}|]*)(?:\||\}\})', 1)"

WIKI_LINKS = f"""
    SELECT page_id, target, target_id, count(*) AS link_count
    FROM ({_normalize_titles(LINK_TARGETS_EXPR)})
    LEFT JOIN (SELECT title AS target, min(page_id) AS target_id FROM ({ARTICLES}) GROUP BY ALL)
    USING (target)
    GROUP BY ALL
"""

REDIRECT_TARGETS = f"""
    WITH RECURSIVE titled AS MATERIALIZED (
        SELECT DISTINCT ON (title) page_id AS id, title, redirect_title AS onward
        FROM ({PAGES}) ORDER BY page_id
    ), walk AS (
        SELECT page_id, page_id AS id, title, redirect_title AS onward, []::BIGINT[] AS passed
        FROM ({PAGES}) WHERE redirect_title IS NOT NULL
        UNION ALL
        SELECT page_id, titled.*, list_append(passed, walk.id)
        FROM walk LEFT JOIN titled ON titled.title = walk.onward
        WHERE walk.onward IS NOT NULL AND NOT list_contains(passed, walk.id)
    )
    SELECT DISTINCT ON (page_id) page_id,
           CASE WHEN id IS NULL THEN 'broken' WHEN onward IS NULL THEN 'resolved' ELSE 'loop'
           END AS status,
           if(status = 'resolved', id, NULL) AS target_id,
           if(status = 'resolved', title, NULL) AS target_title,
           if(status = 'resolved', len(passed), NULL)::INT AS hops
    FROM walk ORDER BY len(passed) DESC
"""


def _descendant_pages_sql(edges: str, root_title: str, namespace_prefix: str) -> str:
    return f"""
        WITH RECURSIVE edges AS MATERIALIZED (
            SELECT page_id, title, {VERDICT} = 'kept' AS kept, target
            FROM ({edges}) JOIN ({ARTICLES}) USING (page_id)
        ), reached AS (
            SELECT page_id, title, 1 AS depth, kept FROM edges WHERE target = '{root_title}'
            UNION
            SELECT edges.page_id, edges.title, depth + 1, edges.kept
            FROM reached JOIN edges ON target = reached.title AND starts_with(target, '{namespace_prefix}')
            WHERE depth <= (SELECT count(DISTINCT title) FROM edges WHERE title LIKE '{namespace_prefix}%')
        )
        SELECT page_id, title, min(depth) AS depth, kept FROM reached GROUP BY ALL
    """


CATEGORY_MEMBERS = _descendant_pages_sql(
    _normalize_titles(LINK_TARGETS_EXPR), "Category:Countries", "Category:"
)

INFOBOX_USERS = _descendant_pages_sql(
    f"SELECT page_id, 'Template:' || target AS target FROM ({_normalize_titles(TEMPLATE_NAMES_EXPR)})",
    "Template:Infobox country",
    "Template:",
)

CAPITAL_PAGES = f"""
    SELECT page_id, title, capital, capital_page_id, capital_population,
           capital_population / nullif(population, 0) AS population_share
    FROM ({EXTRACTED_RECORDS})
    LEFT JOIN (
        SELECT capital, if(status IS NULL, page_id, target_id) AS capital_page_id
        FROM (SELECT replace(title, ',', '') AS capital, min(page_id) AS page_id
              FROM ({ARTICLES}) GROUP BY ALL)
        LEFT JOIN ({REDIRECT_TARGETS}) USING (page_id)
    ) USING (capital)
    LEFT JOIN (SELECT page_id AS capital_page_id, population AS capital_population
               FROM ({SETTLEMENT_RECORDS})) USING (capital_page_id)
    WHERE capital IS NOT NULL
"""

ALIASES_WITH_ORIGIN = rf"""
    WITH redirects AS MATERIALIZED ({REDIRECT_TARGETS}),
    countries AS MATERIALIZED ({EXTRACTED_RECORDS}),
    written AS (
        SELECT link,
               trim(regexp_replace(regexp_extract(link, '^[^|#]*'), '[_\s\v]+', ' ', 'g')) AS name,
               upper(name[1]) || name[2:] AS target
        FROM (SELECT unnest(regexp_extract_all(prepared, '\[\[([^\[\]]*)\]\]', 1)) AS link
              FROM ({PREPARED_ARTICLES}))
    ), names AS (
        SELECT if(contains(link, '|'), link[strpos(link, '|') + 1:], target) AS name,
               if(status IS NULL, page_id, target_id) AS page_id, 1 AS links
        FROM written
        JOIN (SELECT title AS target, min(page_id) AS page_id FROM ({ARTICLES}) GROUP BY ALL)
        USING (target)
        LEFT JOIN redirects USING (page_id) WHERE target <> ''
        UNION ALL SELECT unnest([title, name]), page_id, 0 FROM countries
        UNION ALL SELECT title, target_id, 0 FROM redirects JOIN ({PAGES}) USING (page_id)
    ), counted AS (
        SELECT alias, page_id, min(links) = 0 AS is_name, sum(links) AS own,
               sum(sum(links)) OVER (PARTITION BY alias) AS total
        FROM (
            SELECT page_id, links, array_to_string(regexp_extract_all(
                lower(name), '[\pL\pM\pN_]+(?:[''.][\pL\pM\pN_]+)*'), ' ') AS alias
            FROM names
        )
        WHERE alias <> '' AND page_id IS NOT NULL GROUP BY alias, page_id
    )
    SELECT alias, page_id, title, own::BIGINT AS links, total::BIGINT AS total_links,
           count(*) OVER (PARTITION BY alias) AS countries, is_name
    FROM counted JOIN countries USING (page_id)
"""
COUNTRY_ALIASES = f"SELECT * EXCLUDE (is_name) FROM ({ALIASES_WITH_ORIGIN})"

COUNTRY_MENTIONS = f"""
    WITH RECURSIVE meanings AS MATERIALIZED (
        SELECT DISTINCT ON (alias) alias, page_id AS country_id, title AS country_title,
               count(*) OVER (PARTITION BY alias) AS candidates
        FROM ({ALIASES_WITH_ORIGIN}) WHERE is_name ORDER BY links DESC, page_id
    ), longest AS MATERIALIZED (
        SELECT page_id, start AS pos, arg_max(alias, size) AS alias, start + max(size) AS resume
        FROM (
            SELECT doc_id AS page_id, (pos - place + 1)::INT AS start, alias, size
            FROM (SELECT alias, len(words) AS size, generate_subscripts(words, 1) AS place,
                         unnest(words) AS term
                  FROM (SELECT alias, string_split(alias, ' ') AS words FROM meanings))
            JOIN ({explode_tokens_sql(ARTICLE_FIELDS)}) USING (term)
            GROUP BY ALL HAVING count(*) = size
        )
        GROUP BY page_id, start
    ), steps AS MATERIALIZED (
        SELECT own.page_id, own.pos, later.pos AS next_pos
        FROM longest own
        ASOF JOIN longest later ON own.page_id = later.page_id AND own.resume <= later.pos
    ), taken AS (
        SELECT page_id, min(pos) AS pos FROM longest GROUP BY page_id
        UNION ALL SELECT page_id, next_pos FROM taken JOIN steps USING (page_id, pos)
    )
    SELECT page_id, pos, alias, country_id, country_title, candidates
    FROM taken JOIN longest USING (page_id, pos) JOIN meanings USING (alias)
"""
