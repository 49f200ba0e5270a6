"""Tests that token counts match the `tokenizers` library regardless of lookup table and cache contents."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from factatlas.llm import token_counts
from factatlas.llm.token_counts import (
    ByteLevelBpe,
    count_tokens,
    build_token_length_table,
)
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support.compare import assert_rows_equal, get_physical_plan

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u180e\u200b\u2028\u3000'.<|>_aZé7½²語😀\u0301\0",
    *(
        "'s",
        "'ll",
        "re",
        "  ",
        "the",
        "<|endoftext|>",
        "<|endoftext",
        "\U00011f04",
        "\U000e0fff",
    ),
]


@pytest.fixture(scope="module")
def tokenizer():
    return ByteLevelBpe.from_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encode(tokenizer):
    reference_tokenizer = Tokenizer.from_str(tokenizer.definition)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")
        ).map("".join)
    )
)
def test_pre_tokenization_preserves_token_ids(tokenizer, encode, texts):
    pre_tokens, offsets = tokenizer.pre_tokens(pa.array(texts, pa.string()))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        parts = pre_tokens[start:end].to_pylist()
        assert [token for part in parts for token in encode(part)] == encode(text)


def test_plain_prose_splits_into_standard_pre_tokens(tokenizer):
    pre_tokens, _ = tokenizer.pre_tokens(pa.array(["Née in 1984, twice!"]))
    assert pre_tokens.to_pylist() == ["Née", " in", " 1984", ",", " twice", "!"]


@pytest.mark.parametrize("table", [None, {}])
def test_edge_case_counts_match_reference_tokenizer(
    spark, monkeypatch, tokenizer, encode, table
):
    monkeypatch.setattr(token_counts, "CACHE_ENTRIES", 100)
    rng = random.Random(1)
    texts = [
        None,
        "",
        " ",
        "x" * 50_000,
        generate_text(rng, 350_000),
        "a  <|endoftext|> b",
        "same",
        "same",
    ]
    texts += ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=40)) for _ in range(500)]
    rows = [(n % 300 or None, text) for n, text in enumerate(texts)]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows)), tokenizer, table
    )
    assert "Exchange" not in get_physical_plan(counts_df)
    assert_rows_equal(
        counts_df.select("doc_id", "n_bytes", "n_tokens"),
        [
            (doc_id, len((text or "").encode()), len(encode(text)))
            for doc_id, text in rows
        ],
    )


def test_lookup_table_contains_most_frequent_pre_tokens(spark, tokenizer, encode):
    docs = documents(spark, [(n, f"the zorvelian zorvelian w{n}") for n in range(50)])
    assert build_token_length_table(docs, tokenizer, entries=1) == {
        " zorvelian": len(encode(" zorvelian"))
    }


def test_empty_input_returns_empty_output(spark, tokenizer):
    assert count_tokens(documents(spark, []), tokenizer).isEmpty()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelBpe.from_file("word_bpe_49k.json")
