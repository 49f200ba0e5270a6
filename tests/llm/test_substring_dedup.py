"""Tests that anchor-based substring deduplication matches a brute-force comparison of all windows."""

import random

import pytest

from factatlas.llm.substring_dedup import find_repeats, remove_repeats
from factatlas.session import overridden
from factatlas.sources.workspace import materialize
from tests.llm import naive
from tests.llm.corpus import (
    documents,
    generate_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, collect_rows


def get_covered_positions(spans):
    return {
        position for span in spans for position in range(span["start"], span["end"])
    }


def generate_overlapping_texts(seed):
    """Generate texts that share substrings at every alignment, with a boilerplate line in a third of them."""
    rng, texts = random.Random(seed), []
    boilerplate = generate_words(rng, 15)
    for n in range(300):
        words = boilerplate * (n % 3 == 0) + generate_words(rng, rng.randint(0, 30))
        for source_words in rng.sample(texts, min(len(texts), 2)):
            start = rng.randint(0, len(source_words))
            words += source_words[start : start + rng.randint(5, 20)] + generate_words(
                rng, n % 2
            )
        texts.append(words + rng.choices("ab", k=rng.choice([0, 0, 25])))
    rng.shuffle(texts)
    return {(n - 100) << 40: " ".join(words) for n, words in enumerate(texts)}


@pytest.mark.parametrize("min_words", [1, 4, 13])
def test_removed_words_match_naive_reference(spark, min_words):
    texts = generate_overlapping_texts(min_words)
    expected = naive.find_duplicate_word_positions(texts, min_words)
    rows = collect_rows(remove_repeats(documents(spark, texts.items()), min_words))
    assert len(rows) == len(texts)
    for doc_id, text, n_words, n_removed, spans in rows:
        words, dup_positions = naive.split_words(texts[doc_id]), expected[doc_id]
        assert (n_words, n_removed, get_covered_positions(spans)) == (
            len(words),
            len(dup_positions),
            dup_positions,
        )
        assert naive.split_words(text) == [
            word for i, word in enumerate(words) if i not in dup_positions
        ]
        assert all(
            span["end"] < next_span["start"]
            for span, next_span in zip(spans, spans[1:])
        )


def test_multiple_hops_match_naive_reference(spark):
    texts = generate_overlapping_texts(0)
    repeats_df = find_repeats(documents(spark, texts.items()), 13, hop_bits=1)
    expected = {
        doc_id: dups
        for doc_id, dups in naive.find_duplicate_word_positions(texts, 13).items()
        if dups
    }
    assert {
        doc_id: get_covered_positions(spans)
        for doc_id, spans in collect_rows(repeats_df)
    } == expected


def test_match_extension_and_removal_reuse_one_text_shuffle(spark):
    texts = generate_overlapping_texts(2)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        deduped_df = remove_repeats(materialize(documents(spark, texts.items())), 13)
        actual = {
            row.doc_id: get_covered_positions(row.spans) for row in deduped_df.collect()
        }
    assert actual == naive.find_duplicate_word_positions(texts, 13)
    final_plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert final_plan.count("ReusedExchange") == 1
    assert (
        sum("FileScan" in node and "text#" in node for node in final_plan.splitlines())
        == 1
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(random.Random(1), 500_000)
    rows = [
        (1, "a b c a b c"),
        (1, "a b c a b c"),
        (2, " x\na\tb  c\ny "),
        (3, "A b c"),
        (4, None),
        (5, ""),
        (6, "a\u00a0b c"),
        (7, long_text),
        (8, f"first {long_text} last"),
        (9, "q r s"),
        (None, "q r s"),
    ]
    deduped_df = remove_repeats(with_conflicting_columns(documents(spark, rows)), 3)
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "n_words", "n_removed"),
        [
            (1, "a b c a b c", 6, 0),
            (1, "a b c a b c", 6, 0),
            (2, " x\ny ", 5, 3),
            (3, "A b c", 3, 0),
            (4, "", 0, 0),
            (5, "", 0, 0),
            (6, "a\u00a0b c", 2, 0),
            (7, long_text, 500_000, 0),
            (8, "first last", 500_002, 500_000),
            (9, "q r s", 3, 0),
        ],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "one"), (2, "one")]])
def test_removes_nothing_from_empty_or_short_input(spark, rows):
    deduped_df = remove_repeats(documents(spark, rows), 13)
    assert_rows_equal(
        deduped_df.select("doc_id", "n_removed"), [(doc_id, 0) for doc_id, _ in rows]
    )
