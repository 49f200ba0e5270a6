"""Reference SQL for each named query that can be expressed in SQL."""

from factatlas.queries import (
    extraction_sql,
    indexing_sql,
    links_sql,
    records_sql,
    revisions_sql,
    search_sql,
    steps_sql,
    streams_sql,
)

EXPECTED_SQL = {
    "dump_to_answers": search_sql.DUMP_ANSWERS,
    "parse_search_requests": search_sql.PARSED_REQUESTS,
    "answer_search_requests": search_sql.ANSWERS,
    "count_request_hits": search_sql.HIT_COUNTS,
    "search_terms": search_sql.TERM_HITS,
    "search_field": search_sql.FIELD_HITS,
    "search_boolean": search_sql.BOOLEAN_HITS,
    "search_phrase": search_sql.PHRASE_HITS,
    "search_wildcard": search_sql.WILDCARD_HITS,
    "search_regex": search_sql.REGEX_HITS,
    "search_fuzzy": search_sql.FUZZY_HITS,
    "search_range": search_sql.RANGE_HITS,
    "search_boosted": search_sql.BOOSTED_HITS,
    "search_all_except": search_sql.ALL_EXCEPT_HITS,
    "search_numeric_range": search_sql.NUMERIC_RANGE_HITS,
    "search_article_text": search_sql.ARTICLE_HITS,
    "search_article_phrases": search_sql.ARTICLE_PHRASE_HITS,
    "search_text_corpus": search_sql.CORPUS_HITS,
    "search_facets": search_sql.CURRENCY_FACETS,
    "similar_countries": search_sql.SIMILAR_COUNTRIES,
    "suggest_spellings": search_sql.SPELLING_SUGGESTIONS,
    "query_log_report": search_sql.QUERY_LOG,
    "evaluate_ranking": search_sql.RANKING_QUALITY,
    "tune_bm25": search_sql.TUNED_PARAMETERS,
    "select_articles": extraction_sql.ARTICLES,
    "filter_country_articles": extraction_sql.PAGE_VERDICTS,
    "decode_entities": extraction_sql.DECODED_TEXTS,
    "strip_tags": extraction_sql.PREPARED_TEXTS,
    "clean_parameter_values": extraction_sql.PARAMETER_VALUES,
    "parse_quantities": extraction_sql.QUANTITIES,
    "extract_text_facts": extraction_sql.TEXT_FACTS,
    "extract_numeric_facts": extraction_sql.NUMERIC_FACTS,
    "extract_languages": extraction_sql.LANGUAGES,
    "extract_country_records": extraction_sql.COUNTRY_RECORDS,
    "extract_settlement_records": extraction_sql.SETTLEMENT_RECORDS,
    "fact_coverage_report": extraction_sql.FACT_COVERAGE,
    "extract_infobox_parameters": extraction_sql.INFOBOX_PARAMETERS,
    "infobox_parameter_usage": extraction_sql.PARAMETER_USAGE,
    "extract_population_shares": extraction_sql.POPULATION_SHARES,
    "build_search_documents": indexing_sql.DOCUMENTS,
    "tokenize_fields": indexing_sql.FIELD_TOKENS,
    "build_postings": indexing_sql.POSTINGS,
    "term_statistics": indexing_sql.TERM_STATISTICS,
    "field_statistics": indexing_sql.FIELD_STATISTICS,
    "rebuild_saved_index": indexing_sql.INDEXED_DOCUMENTS,
    "index_article_text": indexing_sql.ARTICLE_DICTIONARY,
    "export_grouped_records": records_sql.RECORDS_BY_TITLE,
    "title_fact_conflicts": records_sql.TITLE_CONFLICTS,
    "currency_language_totals": records_sql.GROUP_TOTALS,
    "rank_countries": records_sql.COUNTRY_RANKS,
    "merge_revisions_into_records": revisions_sql.MERGED_RECORDS,
    "update_index_from_revisions": revisions_sql.UPDATED_POSTINGS,
    "group_revision_records_by_title": revisions_sql.TITLE_SUMMARIES,
    "fact_history": revisions_sql.FACT_PERIODS,
    "diff_records_since_dump": revisions_sql.RECORD_DIFFERENCES,
    "extract_wiki_links": links_sql.WIKI_LINKS,
    "resolve_redirects": links_sql.REDIRECT_TARGETS,
    "country_category_members": links_sql.CATEGORY_MEMBERS,
    "trace_infobox_wrappers": links_sql.INFOBOX_USERS,
    "link_capitals_to_pages": links_sql.CAPITAL_PAGES,
    "build_country_aliases": links_sql.COUNTRY_ALIASES,
    "link_country_mentions": links_sql.COUNTRY_MENTIONS,
    "search_common_word": search_sql.COMMON_WORD_HITS,
    "search_word_parts": search_sql.SUBSTRING_HITS,
    "build_query_completions": search_sql.QUERY_COMPLETIONS,
    "term_trigrams": search_sql.TERM_TRIGRAMS,
    "posting_weights": search_sql.POSTING_WEIGHTS,
    "stream_current_records": streams_sql.CURRENT_RECORDS,
    "stream_index_updates": streams_sql.CURRENT_DICTIONARY,
    "stream_saved_search_alerts": streams_sql.ALERTS,
    "stream_answer_requests": streams_sql.REPLIES,
    "stream_request_counts": streams_sql.HOURLY_TRAFFIC,
    "stream_request_sessions": streams_sql.VISITS,
    "drop_incomplete": steps_sql.COMPLETE_PAGES,
    "exclude_titles": steps_sql.ALLOWED_TITLES,
    "require_marker": steps_sql.PAGES_WITH_MARKER,
    "strip_param_names": steps_sql.LINES_WITHOUT_NAMES,
    "strip_noise": steps_sql.VALUES_WITHOUT_NOISE,
    "strip_punctuation": steps_sql.VALUES_WITHOUT_PUNCTUATION,
    "parse_quantity": steps_sql.VALUES_AS_NUMBERS,
    "merge_matches": steps_sql.MERGED_VALUES,
    "distinct_matches": steps_sql.DISTINCT_PHRASES,
    "drop_generic_languages": steps_sql.SPECIFIC_PHRASES,
    "extract_name": steps_sql.NAMES,
    "extract_capital": steps_sql.CAPITALS,
    "extract_population": steps_sql.POPULATIONS,
    "extract_area": steps_sql.AREAS,
    "extract_gdp": steps_sql.GDPS,
    "extract_currency": steps_sql.CURRENCIES,
    "extract_records": steps_sql.FACTS_OF_ALL_ARTICLES,
    "group_by_title": steps_sql.PAGES_BY_TITLE,
    "write_records": steps_sql.DUMP_PAGES_BY_TITLE,
    "read_records": steps_sql.DUMP_RECORDS_BY_TITLE,
    "first_per_title": steps_sql.FIRST_RECORDS,
    "add_content": steps_sql.RECORD_CONTENTS,
    "to_fields": indexing_sql.DOCUMENT_FIELDS,
    "tokenize": steps_sql.ARTICLE_TOKENS,
    "index_stats": steps_sql.FIELD_LENGTHS,
    "write_index": indexing_sql.POSTINGS,
    "read_index": steps_sql.SAVED_DICTIONARY,
    "search_all": steps_sql.ALL_DOCUMENTS,
    "boost_hits": steps_sql.BOOSTED_MATCHES,
    "top_hits": search_sql.SAMPLE_HITS,
    "count_hits": steps_sql.HIT_COUNT,
    "fetch_documents": steps_sql.HIT_DOCUMENTS,
    "project_answer": steps_sql.HIT_CAPITALS,
    "drop_empty_answers": steps_sql.NON_EMPTY_CAPITALS,
    "search_batch": search_sql.ANSWERS,
}
