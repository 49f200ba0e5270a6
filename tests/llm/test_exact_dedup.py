"""Tests that block-based exact deduplication groups texts if and only if they are identical."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from factatlas.llm.exact_dedup import (
    BLOCK_BYTES,
    _split_into_blocks,
    find_exact_duplicates,
)
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support.compare import assert_rows_equal


def expected_groups(texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[text or ""].append(doc_id)
    return [
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for ids in groups.values()
        for doc_id in ids
    ]


def test_distinguishes_texts_with_shared_blocks(spark):
    # With two letters and 2-byte blocks, every block and block pair is a hot key that gets split.
    rng = random.Random(1)
    texts = {
        n: "".join(rng.choices("aé", k=rng.randint(0, 7))) for n in range(-100, 1400)
    }
    actual = find_exact_duplicates(documents(spark, texts.items()), block_bytes=2)
    assert_rows_equal(actual, expected_groups(texts))


def test_handles_edge_case_rows(spark):
    long_text = "word " * 400_000
    texts = {
        1: None,
        2: "",
        3: " ",
        4: long_text,
        5: long_text,
        6: long_text + "x",
        7: "x" + long_text[1:],
        8: "\0",
    }
    rows = [*texts.items(), (3, " "), (4, long_text), (None, ""), (None, None)]
    docs = with_conflicting_columns(documents(spark, rows))
    assert_rows_equal(
        find_exact_duplicates(docs, block_bytes=300_000), expected_groups(texts)
    )


def test_splits_large_text_in_linear_time(spark):
    # Copying the full text once per block would copy a terabyte in total.
    large_doc = documents(spark, [(1, "x" * (32 << 20))]).select(
        F.col("text").cast("binary")
    )
    blocks = large_doc.repartition(1).select(
        F.explode(_split_into_blocks("text", BLOCK_BYTES))
    )
    assert_rows_equal(blocks.groupBy("col").count(), [(b"x" * BLOCK_BYTES, 32 << 10)])


def test_handles_skewed_group_and_preserves_passthrough_columns(spark):
    rows = [(n, "same" if n % 10 else f"own {n}", f"tag {n}") for n in range(3000)]
    actual = find_exact_duplicates(
        documents(spark, rows, ", name STRING"), carry=["name"]
    )
    expected = expected_groups({doc_id: text for doc_id, text, _ in rows})
    assert_rows_equal(actual, [(*row, f"tag {row[0]}") for row in expected])


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_rejects_zero_block_size(spark):
    with pytest.raises(ValueError, match="block_bytes"):
        find_exact_duplicates(documents(spark, []), block_bytes=0)
