"""Data skipping: searches scan a fraction of a persisted index and return the same hits."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from factatlas.functions.columns import MAX_RANGES, in_id_blocks
from factatlas.limits import BLOCK_DOCUMENTS, HOT_KEY_ROWS, FULL_SCAN_BYTES
from factatlas.operators.indexing import build_index, postings_with_df
from factatlas.search import single, skipping
from factatlas.session import overridden
from factatlas.sources import index_files
from factatlas.sources.index_tables import IndexTables
from factatlas.sources.store import Store
from tests.support.brute_force import ReferenceField, rank_hits
from tests.support.build import make_df
from tests.support.compare import (
    assert_rows_equal,
    assert_index_equal,
    get_physical_plan,
    count_scanned_rows,
    collect_column,
)

DOCS_SCHEMA = "doc_id BIGINT, content STRING"
LARGE_DOC_COUNT = 200_000
DOC_PAGE_ROWS = index_files.DOCUMENTS_LAYOUT.page_rows


def build_skipping_index(docs_df, index_dir):
    index_files.write_index(docs_df, str(index_dir), ["content"])
    index_files.build_skipping_tables(docs_df.sparkSession, str(index_dir))
    return index_files.read_index(docs_df.sparkSession, str(index_dir))


def generate_random_texts(rng, doc_ids, longest):
    words = ["the", "of", "port", "mira", "rare"]
    weights = [40, 20, 10, 5, 0.2]
    return {
        n: " ".join(rng.choices(words, weights, k=rng.randint(0, longest)))
        for n in doc_ids
    }


def assert_best_hits(index, texts, query, k):
    actual_df = single.best_hits(index, query, k).select("rank", "doc_id", "score")
    assert_rows_equal(
        actual_df, rank_hits(ReferenceField(texts).any_of(query.split()), k)
    )


def make_interleaved_docs(spark, num_docs):
    """Build documents that all contain "common", with each partition spanning the full ID range."""
    return (
        spark.range(num_docs)
        .selectExpr(
            "id AS doc_id", "pmod(hash(id), 3) + 1 AS tf", "pmod(xxhash64(id), 7) AS xs"
        )
        .selectExpr(
            "doc_id", "repeat('common ', tf) || repeat('x ', int(xs)) AS content"
        )
        .repartition(8, "doc_id")
    )


@pytest.fixture(scope="module")
def large_index(spark, tmp_path_factory):
    with overridden(spark, {FULL_SCAN_BYTES.setting: 0}):
        return build_skipping_index(
            make_interleaved_docs(spark, LARGE_DOC_COUNT),
            tmp_path_factory.mktemp("large"),
        )


def count_rows_scanned_by_fetch(index, doc_ids):
    """Fetch documents by ID, verify the result and return the number of rows scanned."""
    hits_df = make_df(index.spark, zip(doc_ids), "doc_id BIGINT")
    with overridden(index.spark, {FULL_SCAN_BYTES.setting: 0}):
        fetched_df = single.fetch_documents(hits_df, index.docs)
    assert_rows_equal(fetched_df, hits_df.join(index.docs, "doc_id"))
    return count_scanned_rows(fetched_df, "docs")


@pytest.mark.parametrize("bits", [0, 3])
def test_block_filter_is_exact_beyond_max_ranges(spark, bits):
    blocks = random.Random(2).sample(range(-900, 900), 3 * MAX_RANGES) + [
        -(2**63) >> bits
    ]
    ids = [*range(-8000, 8000), -(2**63), 2**63 - 1]
    filtered_df = make_df(spark, zip(ids), "id BIGINT").where(
        in_id_blocks("id", blocks, bits)
    )
    assert collect_column(filtered_df, "id") == [n for n in ids if n >> bits in blocks]


def test_fetch_scans_at_most_one_parquet_page_per_hit(large_index):
    doc_ids = [
        *random.Random(3).sample(range(LARGE_DOC_COUNT), 150),
        None,
        LARGE_DOC_COUNT + 5,
    ]
    assert count_rows_scanned_by_fetch(large_index, doc_ids) <= 150 * DOC_PAGE_ROWS


def test_bloom_filters_skip_files_with_overlapping_id_ranges(spark, tmp_path):
    index_files.write_index(
        make_interleaved_docs(spark, 20_000), str(tmp_path), ["content"]
    )
    index = index_files.read_index(spark, str(tmp_path))
    assert len(index.docs.inputFiles()) == 8
    assert count_rows_scanned_by_fetch(index, [9_999]) == DOC_PAGE_ROWS


def test_top_k_search_skips_most_postings_of_common_term(large_index, monkeypatch):
    scanned_row_counts = []
    original_search = skipping.best_by_blocks

    def search_spy(index, weights, top_hits_fn, k):
        def record_scan(index_subset):
            scanned_row_counts.append(
                count_scanned_rows(top_hits_fn(index_subset), "postings")
            )
            return top_hits_fn(index_subset)

        return original_search(index, weights, record_scan, k)

    monkeypatch.setattr(single, "best_by_blocks", search_spy)
    expected_df = single.top_hits(single.search_terms(large_index, "common"))
    assert_rows_equal(single.best_hits(large_index, "common"), expected_df)
    assert 150 <= sum(scanned_row_counts) < LARGE_DOC_COUNT / 4


@pytest.mark.usefixtures("either_plans")
def test_block_skipping_preserves_hits(spark, tmp_path):
    rng = random.Random(4)
    texts = generate_random_texts(rng, rng.sample(range(-3000, 3000), 900), longest=9)
    with overridden(spark, {BLOCK_DOCUMENTS.setting: 32}):
        index = build_skipping_index(
            make_df(spark, texts.items(), DOCS_SCHEMA), tmp_path
        )
    assert (
        {"the", "of"}
        <= set(collect_column(index.ceilings, "term"))
        <= {"the", "of", "port", "mira"}
    )
    for query, k in [
        ("the", 5),
        ("the of of", 10),
        ("rare the", 3),
        ("rare", 150),
        ("nowhere", 5),
    ]:
        assert_best_hits(index, texts, query, k)


def test_skipping_tables_stay_correct_when_updates_change_average_doc_length(
    spark, tmp_path
):
    rng = random.Random(6)
    texts = generate_random_texts(rng, range(600), longest=6) | {3: "highlander"}
    with overridden(spark, {BLOCK_DOCUMENTS.setting: 32}):
        build_skipping_index(make_df(spark, texts.items(), DOCS_SCHEMA), tmp_path)
    removed = {doc_id: texts.pop(doc_id) for doc_id in range(0, 600, 3)}
    added = generate_random_texts(rng, range(0, 900, 6), longest=60) | {
        597: "the " * 50,
        9: "islanders",
    }
    store = Store(spark, str(tmp_path))
    changes = (make_df(spark, docs.items(), DOCS_SCHEMA) for docs in (removed, added))
    index_files.stage_document_changes(store, *changes)
    store.publish()

    index = index_files.read_index(spark, str(tmp_path))
    for query in ("the", "of rare"):
        assert_best_hits(index, texts | added, query, 5)
    assert_rows_equal(single.search_regex(index, "content", ".+lander.*"), [(9, 1.0)])


def test_bucketed_postings_join_term_stats_without_shuffle(spark, tmp_path):
    texts = {doc_id: f"common w{doc_id % 500}" for doc_id in range(2000)}
    index = build_index(make_df(spark, texts.items(), DOCS_SCHEMA), ["content"])
    tables = IndexTables(spark, "t")
    with overridden(spark, {HOT_KEY_ROWS.setting: 50}):
        tables.write(index, str(tmp_path), buckets=8)
    assert_index_equal(tables.read(), index)
    assert_rows_equal(
        single.search_terms(tables.read(), "w7"),
        ReferenceField(texts).term("w7").items(),
    )

    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = tables.postings_with_stats()
        assert "SortMergeJoin" in get_physical_plan(
            joined_df
        ) and "Exchange" not in get_physical_plan(joined_df)
    tables.forget()
    assert not spark.catalog.tableExists("t_postings")
    assert_rows_equal(joined_df.drop("total_tf"), postings_with_df(index))
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in Path(tmp_path).glob("postings/*.parquet")
    ]
    assert len(row_counts) == 8 and max(row_counts) < len(texts) / 2
