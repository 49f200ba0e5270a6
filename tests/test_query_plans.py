"""Physical plan properties that affect performance at scale."""

import re

import pytest

from factatlas.limits import SINGLE_TASK_BYTES, FULL_SHUFFLE_BYTES
from factatlas.operators import articles, documents, extraction, indexing, infoboxes
from factatlas.plans.extraction import page_outcomes
from factatlas.search import batch, single
from factatlas.session import overridden
from factatlas.sources import dumps
from factatlas.sources.tables import read_table, coalesce_if_small
from tests.support.build import make_df, make_page_xml, write_dump
from tests.support.compare import assert_rows_equal, get_physical_plan


@pytest.fixture(scope="module")
def tables(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def index(spark, tables):
    return indexing.build_index(read_table(spark, tables, "documents"), ["text"])


def test_extraction_prunes_columns_and_avoids_shuffles_and_python_udfs(spark, tables):
    pages_df = articles.flatten_pages(read_table(spark, tables, "wiki_pages"))
    plan = get_physical_plan(extraction.extract_page_records(pages_df))
    assert (
        "struct<id:bigint,title:string,revision:struct<text:struct<_value:string>>>"
        in plan
    )
    assert "IsNotNull(title)" in plan
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_dump_page_is_parsed_and_preprocessed_once(spark, tmp_path):
    plans = []

    def transform_and_capture_plan(pages_df):
        plans.append(get_physical_plan(page_outcomes(pages_df)))
        return page_outcomes(pages_df)

    dumps.read_pages(
        spark,
        write_dump(tmp_path / "a.xml", [make_page_xml(1, "A", "a")]),
        transform_and_capture_plan,
    )
    (plan,) = plans
    assert plan.count("from_xml(") == 1
    assert plan.count("</ref>") == 1
    assert "Exchange" not in plan


def test_infobox_parameters_avoid_python_udfs(spark, tables):
    pages_df = articles.select_articles(read_table(spark, tables, "wiki_pages"))
    assert "Python" not in get_physical_plan(infoboxes.infobox_parameters(pages_df))


def test_deduplication_shuffles_text_only_for_candidate_duplicates(spark, tables):
    pages_df = articles.select_articles(read_table(spark, tables, "wiki_pages"))
    plan_tree = get_physical_plan(
        articles.drop_duplicate_pages_with_text(pages_df)
    ).partition("\n\n")[0]
    unshuffled, shuffled = plan_tree.split(" Exchange ")
    assert (
        "LeftAnti" in unshuffled
        and "LeftAnti" not in shuffled
        and "LeftSemi" in shuffled
    )


@pytest.mark.parametrize(("limit", "filters"), [(1 << 30, False), (100, True)])
def test_deduplication_uses_full_shuffle_only_for_small_scans(
    spark, tables, limit, filters
):
    pages_df = articles.select_articles(read_table(spark, tables, "wiki_pages"))
    with overridden(spark, {FULL_SHUFFLE_BYTES.setting: limit}):
        deduplicated_df = articles.deduplicate_pages(pages_df)
    assert ("LeftAnti" in get_physical_plan(deduplicated_df)) == filters
    assert_rows_equal(deduplicated_df, pages_df.distinct())


def test_first_record_selection_uses_partial_aggregation(spark, tables):
    plan = get_physical_plan(
        documents.country_documents(read_table(spark, tables, "country_records"))
    )
    assert "partial_min_by" in plan
    assert len(re.findall(r"\) Exchange", plan)) == 1


@pytest.mark.parametrize(("limit", "shuffles"), [(1 << 20, False), (100, True)])
def test_group_by_avoids_shuffle_only_for_small_tables(spark, tables, limit, shuffles):
    with overridden(spark, {SINGLE_TASK_BYTES.setting: limit}):
        records_df = coalesce_if_small(read_table(spark, tables, "country_records"))
    assert (
        "Exchange" in get_physical_plan(records_df.groupBy("currency").count())
    ) == shuffles


def test_postings_avoid_shuffles_and_python_udfs(spark, tables):
    plan = get_physical_plan(
        indexing.build_document_postings(
            read_table(spark, tables, "documents"), ["text"]
        )
    )
    assert plan.count("regexp_extract_all(") == 1
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_single_search_pushes_down_term_filter_and_avoids_global_sort(index):
    plan = get_physical_plan(
        single.top_hits(single.search_field(index, "text", "ther thon"))
    )
    assert "In(term, [ther,thon])" in plan
    assert "TakeOrderedAndProject" in plan
    assert "positions" not in plan


def test_batch_search_applies_partial_top_k_before_final_shuffle(spark, index):
    queries_df = make_df(spark, [(1, "ther thon")], "query_id INT, query STRING")
    plan = get_physical_plan(batch.keyword_hits(index, queries_df, field="text"))
    assert "row_number(), 150, Partial" in plan
    assert not re.search("Cartesian|NestedLoop", plan)
