"""DuckDB SQL reference for the extraction queries. Rules are reimplemented, not imported."""

from html.entities import name2codepoint

PAGES = """
    SELECT DISTINCT id AS page_id, title, ns, redirect._title AS redirect_title,
           revision.text._value AS wikitext
    FROM wiki_pages
"""
ARTICLES = f"""
    SELECT page_id, title, wikitext FROM ({PAGES}) WHERE title IS NOT NULL AND wikitext IS NOT NULL
"""

EXCLUDED_BY = """
    [w FOR w IN ['history', 'demographics', 'geography', 'government', 'template', 'list', 'abbey',
                 'special', 'university'] IF contains(lower(title), w)][1]
"""
HAS_MARKER = "coalesce(contains(wikitext, 'Infobox country'), false)"
VERDICT = f"""
    CASE WHEN title IS NULL OR wikitext IS NULL THEN 'incomplete'
         WHEN {EXCLUDED_BY} IS NOT NULL THEN 'excluded_title'
         WHEN {HAS_MARKER} THEN 'kept' ELSE 'no_marker' END
"""
PAGE_VERDICTS = f"""
    SELECT page_id, title, {VERDICT} AS verdict, {EXCLUDED_BY} AS excluded_by,
           {HAS_MARKER} AS has_marker
    FROM ({PAGES})
"""
COUNTRY_ARTICLES = f"SELECT * FROM ({ARTICLES}) WHERE {VERDICT} = 'kept'"

FACT_PARAMS = [
    "common_name",
    "capital",
    "currency",
    "population_estimate",
    "population_census",
    "area_km2",
    "GDP_PPP",
]
IS_NUMBER_PARAM = "param NOT IN ('common_name', 'capital', 'currency')"


def with_decoded(query: str) -> str:
    """Add ``decoded`` and ``entity_count`` to a query with a ``wikitext`` column."""
    return rf"""
        SELECT * EXCLUDE (pieces, codes), list_count(codes)::BIGINT AS entity_count,
               if(wikitext = '', '', array_to_string(
                   list_transform(pieces, lambda p, i: coalesce(chr(codes[i]), p)), '')) AS decoded
        FROM (
            SELECT *, [
                if(c BETWEEN 1 AND 1114111 AND c NOT BETWEEN 55296 AND 57343, c, NULL) FOR c IN [
                    CASE WHEN p SIMILAR TO '&#[0-9]+;' THEN try_cast(p[3:-2] AS INT)
                         WHEN p SIMILAR TO '&#[xX][0-9a-fA-F]+;'
                         THEN try_cast('0x' || p[4:-2] AS INT)
                         WHEN p SIMILAR TO '&\w+;' THEN MAP {name2codepoint | {"apos": 39}}[p[2:-2]]
                    END FOR p IN pieces]] AS codes
            FROM (SELECT *, regexp_extract_all(wikitext, '&#?\w+;|&|[^&]+') AS pieces FROM ({query}))
        )
    """


def with_prepared(query: str) -> str:
    """Add the preprocessed text as ``prepared`` to a query with a ``wikitext`` column."""
    return rf"""
        SELECT *, replace(decoded, chr(160), ' ')
            .regexp_replace('(?s)<!--.*?-->', '', 'g')
            .regexp_replace('<ref\b[^>]*/>', '', 'g')
            .regexp_replace('(?s)<ref\b[^>]*>.*?</ref>', '', 'g')
            .regexp_replace('<[^>\n]*>', '', 'g') AS prepared
        FROM ({with_decoded(query)})
    """


def raw_values(param: str) -> str:
    """Return SQL that extracts the list of a parameter's raw values from ``prepared``."""
    return (
        rf"regexp_extract_all(prepared, '\|[ \t]*' || {param} || '[ \t]*=([^\n]*)', 1)"
    )


def strip_noise_templates(value: str) -> str:
    """Return SQL that strips formatting templates from a value."""
    name_pattern = "(?:in|de)crease(?:neutral|positive|negative)?|steady|hidden|nowrap|[a-z]* ?list"
    return rf"regexp_replace({value}, '(?i)\{{\{{\s*(?:{name_pattern})\s*(?:\||\}}\}}|$)', ' ', 'g')"


def strip_punctuation(value: str) -> str:
    """Return SQL that strips punctuation from a value, yielding null if the result is empty."""
    stripped = rf"regexp_replace({value}, '[\[\]{{}}(),]|''{{2,}}', '', 'g')"
    return rf"nullif(trim(regexp_replace({stripped}, '[|\s\v]+', ' ', 'g'), ' '), '')"


def clean_value(value: str) -> str:
    """Return SQL that converts a raw value to plain text."""
    param_value = strip_noise_templates(
        rf"regexp_replace({value}, '(?s)\|\s*\w+\s*=.*', '')"
    )
    unlinked = (
        rf"regexp_replace({param_value}, '\[\[([^\]|]*)(?:\|[^\]]*)?\]\]', '\1', 'g')"
    )
    return strip_punctuation(rf"regexp_replace({unlinked}, '(?s)(?:\{{\{{|\().*', '')")


PLAIN_NUMBER_PATTERN = r"'^\$?\s*([0-9]+(?:\.[0-9]*)?)$'"
SCALED_NUMBER_PATTERN = r"'^[^0-9]*([0-9]+(?:\.[0-9]*)?)\s*(million|billion|trillion)'"


def parse_amount(value: str) -> str:
    """Return SQL that parses a cleaned value as a number."""
    return f"""
        try_cast(if(regexp_matches({value}, {PLAIN_NUMBER_PATTERN}), regexp_extract({value}, {PLAIN_NUMBER_PATTERN}, 1),
                    regexp_extract({value}, {SCALED_NUMBER_PATTERN}, 1)
                    || CASE regexp_extract({value}, {SCALED_NUMBER_PATTERN}, 2)
                        WHEN 'million' THEN 'e6' WHEN 'billion' THEN 'e9'
                        WHEN 'trillion' THEN 'e12' END) AS DOUBLE)
    """


def text_fact(param: str) -> str:
    """Return SQL that concatenates all cleaned values of a parameter."""
    return f"list_aggregate([{clean_value('v')} FOR v IN {raw_values(param)}], 'string_agg', ' ')"


def number_fact(param: str) -> str:
    """Return SQL that parses the first value of a parameter as a number."""
    return f"[{parse_amount('c')} FOR c IN [{clean_value('v')} FOR v IN {raw_values(param)}]][1]"


def join_non_null(list_expr: str, separator: str = "; ") -> str:
    """Return SQL that concatenates a list's non-null elements; an empty list yields ``''``."""
    joined = f"coalesce(list_aggregate({list_expr}, 'string_agg', '{separator}'), '')"
    return f"if({list_expr} IS NULL, NULL, {joined})"


LANGUAGE_PHRASES = (
    "list_sort(list_distinct(regexp_extract_all(prepared, '[A-Z][a-z]+ language')))"
)
NAMED_LANGUAGES = f"""
    [l FOR l IN {LANGUAGE_PHRASES} IF l[:-10] NOT IN (
        'Official', 'Two', 'The', 'These', 'Minority', 'National', 'Other', 'Common', 'If',
        'Regional', 'Native', 'Spoken', 'Endangered', 'First', 'Last', 'Second', 'What', 'Local',
        'Recognised', 'Known')]
"""


def select_facts(articles: str) -> str:
    """Return SQL that replaces each article's text with the seven fact columns."""
    return rf"""
        SELECT * EXCLUDE (wikitext, entity_count, decoded, prepared),
               {text_fact("'common_name'")} AS name,
               {text_fact("'capital'")} AS capital,
               coalesce({number_fact("'population_estimate'")},
                        {number_fact("'population_census'")}) AS population,
               {number_fact("'area_km2'")} AS area,
               {number_fact("'GDP_PPP'")} AS gdp,
               {text_fact("'currency'")} AS currency,
               if(regexp_matches(prepared, '\|[ \t]*languages[ \t]*='), {NAMED_LANGUAGES}, NULL)
                   AS languages
        FROM ({with_prepared(articles)})
    """


def select_country_records(pages: str) -> str:
    """Return SQL that filters pages to country articles and extracts their facts."""
    return select_facts(f"SELECT * FROM ({pages}) WHERE {VERDICT} = 'kept'")


def with_joined_languages(records: str) -> str:
    """Return SQL that converts the ``languages`` list to a delimited string."""
    return (
        f"SELECT * REPLACE ({join_non_null('languages')} AS languages) FROM ({records})"
    )


PREPARED_ARTICLES = with_prepared(ARTICLES)
PREPARED_COUNTRIES = with_prepared(COUNTRY_ARTICLES)
EXTRACTED_RECORDS = select_country_records(ARTICLES)

DECODED_TEXTS = f"SELECT page_id, decoded, entity_count FROM ({with_decoded(ARTICLES)})"

PREPARED_TEXTS = f"""
    SELECT page_id, prepared, length(decoded) - length(prepared) AS removed_chars
    FROM ({PREPARED_ARTICLES})
"""

PARAMETER_VALUES = f"""
    SELECT *, {clean_value("raw_value")} AS cleaned
    FROM (
        SELECT page_id, param, generate_subscripts(found, 1)::INT AS occurrence,
               unnest(found) AS raw_value
        FROM (SELECT *, {raw_values("param")} AS found
              FROM ({PREPARED_COUNTRIES}), unnest({FACT_PARAMS}) AS params(param))
    )
"""

QUANTITIES = f"""
    SELECT * EXCLUDE (raw_value),
           CASE WHEN cleaned IS NULL THEN 'empty' WHEN regexp_matches(cleaned, {PLAIN_NUMBER_PATTERN}) THEN 'bare'
                ELSE coalesce(nullif(regexp_extract(cleaned, {SCALED_NUMBER_PATTERN}, 2), ''), 'unreadable')
           END AS form,
           {parse_amount("cleaned")} AS amount
    FROM ({PARAMETER_VALUES}) WHERE {IS_NUMBER_PARAM}
"""

TEXT_FACTS = (
    f"SELECT page_id, title, name, capital, currency FROM ({EXTRACTED_RECORDS})"
)

NUMERIC_FACTS = f"""
    SELECT page_id, title, population,
           CASE WHEN estimate IS NOT NULL THEN 'estimate' WHEN population IS NOT NULL THEN 'census'
           END AS population_source,
           area, gdp
    FROM ({EXTRACTED_RECORDS})
    JOIN (SELECT page_id, {number_fact("'population_estimate'")} AS estimate
          FROM ({PREPARED_COUNTRIES})) USING (page_id)
"""

LANGUAGES = with_joined_languages(
    f"SELECT page_id, title, languages, len(languages)::INT AS language_count FROM ({EXTRACTED_RECORDS})"
)

COUNTRY_RECORDS = with_joined_languages(EXTRACTED_RECORDS)

SETTLEMENT_RECORDS = f"""
    SELECT page_id, title, {text_fact("'name'")} AS name, {text_fact("'country'")} AS country,
           {number_fact("'population_total'")} AS population
    FROM ({PREPARED_ARTICLES}) WHERE contains(wikitext, 'Infobox settlement')
"""

FACT_COVERAGE = f"""
    SELECT param, count(page_id) AS articles,
           count(page_id) FILTER (len(found) = 0) AS missing,
           count(page_id) FILTER (len(found) > 0 AND first IS NULL) AS blank,
           count(first) FILTER ({IS_NUMBER_PARAM} AND {parse_amount("first")} IS NULL) AS unreadable,
           count(first) - unreadable AS usable,
           count(page_id) FILTER (len(found) > 1) AS repeated,
           usable / nullif(articles, 0) AS usable_share
    FROM (
        SELECT *, {clean_value("found[1]")} AS first
        FROM (SELECT page_id, param, {raw_values("param")} AS found
              FROM unnest({FACT_PARAMS}) AS params(param) LEFT JOIN ({PREPARED_COUNTRIES}) ON true)
    )
    GROUP BY param
"""

# Tokenize on brackets and pipes from the start of each infobox, tracking the nesting depth after
# each token.
INFOBOX_PARAMETERS = rf"""
    WITH cut AS (
        SELECT page_id, string_split(
            regexp_replace(prepared, '(?i)\{{\{{(\s*infobox)', chr(1) || '\1', 'g'), chr(1)
        ) AS parts
        FROM ({PREPARED_ARTICLES})
    ), tails AS (
        SELECT page_id, n::INT AS infobox_no, regexp_extract_all(
            array_to_string(parts[n + 1:], '{{{{'),
            '(?s)\{{\{{|\[\[|\}}\}}|\]\]|[^{{}}\[\]|]+|.') AS marks
        FROM (SELECT *, unnest(range(1, len(parts))) AS n FROM cut)
    ), depths AS (
        SELECT *, 1 + sum((mark IN ('{{{{', '[['))::INT - (mark IN ('}}}}', ']]'))::INT)
                      OVER (PARTITION BY page_id, infobox_no ORDER BY i) AS depth
        FROM (SELECT page_id, infobox_no, generate_subscripts(marks, 1) AS i, unnest(marks) AS mark
              FROM tails)
    ), inside AS (
        SELECT *, mark = '|' AND depth = 1 AS cuts,
               sum(cuts::INT) OVER (PARTITION BY page_id, infobox_no ORDER BY i) AS piece_no
        FROM depths QUALIFY i < min(i) FILTER (depth = 0) OVER (PARTITION BY page_id, infobox_no)
    ), pieces AS (
        SELECT page_id, infobox_no, piece_no,
               string_agg(if(cuts, '', mark), '' ORDER BY i) AS piece,
               first(piece) OVER (PARTITION BY page_id, infobox_no ORDER BY piece_no) AS head
        FROM inside GROUP BY page_id, infobox_no, piece_no
    )
    SELECT page_id, infobox_no,
           (row_number() OVER (PARTITION BY page_id, infobox_no ORDER BY piece_no))::INT
               AS param_no,
           trim(replace(lower(head), '_', ' '), blanks) AS infobox_type,
           trim(split_part(piece, '=', 1), blanks) AS param,
           trim(piece[strpos(piece, '=') + 1:], blanks) AS raw_value
    FROM pieces, (SELECT e' \t\n\r\f' || chr(11) AS blanks)
    WHERE piece_no > 0 AND contains(piece, '=')
"""

PARAMETER_USAGE = f"""
    WITH uses AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY infobox_type, param, raw_value) AS value_uses,
               count(DISTINCT page_id) OVER (PARTITION BY infobox_type) AS type_pages
        FROM ({INFOBOX_PARAMETERS})
    )
    SELECT infobox_type, param, count(*) AS uses, count(DISTINCT page_id) AS pages,
           count(*) FILTER (raw_value = '') AS empty_uses,
           count(DISTINCT nullif(raw_value, '')) AS distinct_values,
           first(raw_value ORDER BY value_uses DESC, raw_value) FILTER (raw_value <> '') top_value,
           pages / max(type_pages) AS page_share
    FROM uses GROUP BY infobox_type, param
"""

SHARE_PATTERN = r"'([0-9]+(?:\.[0-9]+)?) ?% ?\[\[([^\]|]+)'"
POPULATION_SHARES = f"""
    SELECT page_id, param,
           (row_number() OVER (PARTITION BY page_id, param ORDER BY infobox_no, param_no, i))::INT
               AS entry_no,
           regexp_extract(share, {SHARE_PATTERN}, 2) AS group_name,
           regexp_extract(share, {SHARE_PATTERN}, 1)::DOUBLE AS share_percent
    FROM (
        SELECT *, generate_subscripts(shares, 1) AS i, unnest(shares) AS share
        FROM (SELECT *, regexp_extract_all(raw_value, {SHARE_PATTERN}) AS shares
              FROM ({INFOBOX_PARAMETERS}))
    )
    SEMI JOIN ({COUNTRY_ARTICLES}) USING (page_id)
    WHERE param IN ('religion', 'ethnic_groups')
"""
