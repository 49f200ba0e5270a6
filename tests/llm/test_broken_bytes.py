"""Tests that text-decoding operators tolerate invalid UTF-8. All texts are synthetic."""

import pytest

from factatlas.llm.decontamination import find_leaks
from factatlas.llm.span_tagger import SpanTagger
from factatlas.llm.token_counts import ByteLevelBpe, count_tokens
from factatlas.llm.toxicity import drop_toxic
from tests.support.compare import assert_rows_equal, collect_column


@pytest.fixture(scope="module")
def docs(spark):
    """Return one document with an invalid byte and a copy with U+FFFD in its place."""
    return spark.sql(
        "VALUES (1, X'FF'), (2, X'EFBFBD') AS docs(doc_id, bytes)"
    ).selectExpr(
        "doc_id",
        "'name the seventh moon ' || string(bytes) || ' of the planet Quor' AS text",
    )


def test_invalid_byte_is_treated_as_replacement_character(docs):
    token_counts = count_tokens(docs, ByteLevelBpe.from_file("byte_bpe_50k.json"))
    assert len(set(collect_column(token_counts, "n_tokens"))) == 1
    leaks = find_leaks(docs, docs.toDF("item_id", "text"))
    assert_rows_equal(
        leaks.select("doc_id", "item_id"), [(1, 1), (1, 2), (2, 1), (2, 2)]
    )
    assert drop_toxic(docs, SpanTagger()).count() == 2
