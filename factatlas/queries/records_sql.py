"""DuckDB SQL equivalents of the record queries."""

from factatlas.queries.extraction_sql import with_joined_languages
from factatlas.queries.indexing_sql import (
    DEDUPLICATED_COUNTRIES,
    FACT_COLUMNS_SQL,
    stringify_facts,
)


def number_by_title_sql(records: str) -> str:
    """Build SQL that numbers the records within each title and adds the title's record count."""
    return with_joined_languages(f"""
        SELECT title, (row_number() OVER (PARTITION BY title ORDER BY page_id))::INT AS record_no,
               count(*) OVER (PARTITION BY title) AS record_count, page_id, {FACT_COLUMNS_SQL}
        FROM ({records})
    """)


RECORDS_BY_TITLE = number_by_title_sql("FROM country_records")

TITLE_CONFLICTS = f"""
    SELECT title, fact, count(*) AS records, count(DISTINCT nullif(value, '')) AS distinct_values,
           first(value ORDER BY page_id) AS indexed_value,
           first(value ORDER BY uses DESC, page_id) FILTER (value <> '') AS top_value
    FROM (
        SELECT *, count(*) OVER (PARTITION BY title, fact, value) AS uses
        FROM ({stringify_facts("SELECT DISTINCT ON (page_id) * FROM country_records")})
        UNPIVOT INCLUDE NULLS (value FOR fact IN ({FACT_COLUMNS_SQL}))
    )
    GROUP BY title, fact HAVING distinct_values > 1
"""

USABLE_COUNTRIES = f"""
    SELECT page_id AS doc_id, title, currency, languages,
           if(isfinite(population) AND population > 0, population, NULL) AS population,
           if(isfinite(area) AND area > 0, area, NULL) AS area,
           if(isfinite(gdp) AND gdp > 0, gdp, NULL) AS gdp
    FROM ({DEDUPLICATED_COUNTRIES})
"""

GROUP_TOTALS = f"""
    SELECT group_kind, group_name, count(*) AS countries, sum(population) AS population,
           sum(area) AS area, sum(gdp) AS gdp,
           first(doc_id ORDER BY population DESC, doc_id) FILTER (population > 0) AS largest_doc_id
    FROM (
        SELECT *, 'currency' AS group_kind, currency AS group_name FROM ({USABLE_COUNTRIES})
        UNION
        SELECT *, 'language', unnest(languages) FROM ({USABLE_COUNTRIES})
    )
    WHERE group_name <> '' GROUP BY group_kind, group_name
"""

COUNTRY_RANKS = f"""
    SELECT measure, doc_id, title, amount,
           rank() OVER (PARTITION BY measure ORDER BY amount DESC) AS rank,
           count(*) OVER (PARTITION BY measure) AS ranked_count
    FROM (SELECT *, population / area AS density, gdp / population AS gdp_per_capita
          FROM ({USABLE_COUNTRIES}))
    UNPIVOT (amount FOR measure IN (population, area, gdp, density, gdp_per_capita))
"""
