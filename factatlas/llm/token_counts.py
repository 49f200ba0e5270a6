"""Exact token counts for a byte-level BPE tokenizer, using a two-tier lookup in each task.

The tokenizer splits a text into *pre-tokens* (roughly words) and encodes each independently, so a
text's token count is the sum of its pre-tokens' encoded lengths. Lengths of frequent pre-tokens
come from a broadcast lookup table. The rest are encoded on a cache miss and cached in the Python
worker. Neither tier affects the result, and counting requires no shuffle.
"""

import json
import os
import re
import unicodedata
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import repeat
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from factatlas.llm.arrays import concat_ranges
from factatlas.llm.batches import make_text_udf, iter_text_slices
from factatlas.llm.tables import text_or_empty
from factatlas.llm.texts import CodePoints, strings_from_offsets

# Entry limits for the broadcast lookup table and the per-worker cache.
LOOKUP_TABLE_SIZE = 250_000
CACHE_ENTRIES = 750_000
# Longer pre-tokens rarely repeat and are not stored, which bounds the memory use of both tiers.
MAX_ENTRY_LENGTH = 48
# Limits on the sample used to build the lookup table: number of texts and bytes per text.
NUM_SAMPLE_TEXTS = 2000
MAX_SAMPLE_TEXT_BYTES = 16 << 10

# Added-token options that make matching depend on the surrounding text.
CONTEXT_OPTIONS = ("lstrip", "rstrip", "single_word")

UNKNOWN, BLANK, LETTER, NUMBER, SYMBOL = range(5)


def _classify_character(character: str) -> int:
    """Return the character class used for pre-tokenization.

    Characters that are unassigned, or whose category has changed since Unicode 3.2, are
    ``UNKNOWN`` and left to the tokenizer.
    """
    category = unicodedata.category(character)
    if category == "Cn" or category != unicodedata.ucd_3_2_0.category(character):
        return UNKNOWN
    if category[0] == "Z" or character in "\t\n\v\f\r\x85":
        return BLANK
    return {"L": LETTER, "N": NUMBER}.get(category[0], SYMBOL)


@dataclass(frozen=True)
class ByteLevelBpe:
    """A tokenizer definition in the ``tokenizers`` JSON format, along with its added tokens."""

    definition: str
    added_tokens: Sequence[str]

    @classmethod
    def from_file(cls, name: str, folder: str | None = None) -> Self:
        """Load a tokenizer file, by default from ``TOKENIZER_DIR``. Only the driver needs it."""
        spec = json.loads(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()
        )
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        is_supported = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (spec["normalizer"] or pre_tokenizer["add_prefix_space"])
            and not any(
                token[option] for token in added_tokens for option in CONTEXT_OPTIONS
            )
        )
        if not is_supported:
            raise ValueError(
                f"{name} is no byte-level tokenizer with the standard pre-tokens."
            )
        counting_spec = spec | {"truncation": None, "padding": None}
        return cls(
            json.dumps(counting_spec), [token["content"] for token in added_tokens]
        )

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all pre-tokens and the per-text offsets into it.

        Texts are split only where the tokenizer is guaranteed to split. Contractions, whitespace
        runs and added tokens stay attached to a neighbour, and the tokenizer splits them later.
        """
        chars = CodePoints.of(texts)
        classes = chars.mapped(_classify_character, np.uint8)
        prev_points = chars.points[:-1]
        prev_classes = classes[:-1]
        next_classes = classes[1:]
        is_split = np.zeros(len(classes) + 1, bool)
        is_split[1:-1] = (
            (prev_classes > BLANK)
            & (next_classes != UNKNOWN)
            & (prev_classes != next_classes)
        )
        is_split[1:-1] &= prev_points != ord("'")
        # Attach the last whitespace character before a word to that word.
        is_word_char = np.append(classes > BLANK, False)
        is_word_char[chars.borders] = False
        is_split[:-1] |= (classes == BLANK) & is_word_char[1:]
        for token in self.added_tokens:
            matches = re.finditer(re.escape(token.encode()), chars.data)
            starts = np.searchsorted(
                chars.byte_offsets, [match.start() for match in matches]
            )
            is_split[
                concat_ranges(starts - 1, np.full(len(starts), len(token) + 1))
            ] = False
        is_split[chars.borders] = True
        split_positions = np.flatnonzero(is_split)
        offsets = np.searchsorted(split_positions, chars.borders)
        return (
            strings_from_offsets(chars.data, chars.byte_offsets[split_positions]),
            offsets,
        )


def _encoded_lengths(tokenizer: Tokenizer, pre_tokens: list[str]) -> list[int]:
    encoding = tokenizer.encode(
        pre_tokens, is_pretokenized=True, add_special_tokens=False
    )
    return np.bincount(
        np.array(encoding.word_ids, int), minlength=len(pre_tokens)
    ).tolist()


def build_token_length_table(
    docs: DataFrame,
    tokenizer: ByteLevelBpe,
    entries: int = LOOKUP_TABLE_SIZE,
    sample_size: int = NUM_SAMPLE_TEXTS,
) -> dict[str, int]:
    """Build a lookup table of encoded lengths for the most frequent pre-tokens in a sample.

    The sample is the first ``sample_size`` non-empty texts within the size limit, which avoids
    scanning the corpus twice or shuffling its pre-tokens. An unrepresentative sample only shifts
    more lookups to the worker caches. The table can be reused for any corpus in the same languages.
    """
    short_docs = docs.where(F.octet_length("text").between(1, MAX_SAMPLE_TEXT_BYTES))
    rows = short_docs.select(F.make_valid_utf8("text")).take(sample_size)
    sample = pa.array([text for (text,) in rows], pa.string())
    frequencies = Counter()
    for text_slice in iter_text_slices(sample):
        value_counts = tokenizer.pre_tokens(sample[text_slice])[0].value_counts()
        frequencies.update(
            dict(zip(*(column.to_pylist() for column in value_counts.flatten())))
        )
    frequent = [
        key
        for key, _ in frequencies.most_common(entries)
        if len(key) <= MAX_ENTRY_LENGTH
    ]
    return dict(
        zip(
            frequent,
            _encoded_lengths(Tokenizer.from_str(tokenizer.definition), frequent),
        )
    )


def _look_up_lengths(lookup: dict[str, int], pre_tokens: np.ndarray) -> np.ndarray:
    """Return the encoded length of each pre-token, or 0 if it is not in ``lookup``."""
    return np.fromiter(
        map(lookup.get, pre_tokens, repeat(0)), np.int64, len(pre_tokens)
    )


def count_tokens(
    docs: DataFrame, tokenizer: ByteLevelBpe, table: dict[str, int] | None = None
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for ``text``, without special tokens, truncation or padding.

    ``table`` is the output of ``build_token_length_table`` and is built from ``docs`` by default.
    An added token that appears in a text counts as a single token.

    Null texts are treated as empty. All rows, including duplicates, and all columns are preserved,
    except that existing ``n_bytes`` and ``n_tokens`` columns are overwritten.
    """
    sc = docs.sparkSession.sparkContext
    broadcast_table = sc.broadcast(
        build_token_length_table(docs, tokenizer) if table is None else table
    )
    # Each Python worker loads a broadcast value once and reuses it across tasks.
    worker_state = sc.broadcast({"cache": {}})

    def look_up_token_counts(texts: pa.Array) -> pa.Array:
        state = worker_state.value
        if "encoder" not in state:
            state["encoder"] = Tokenizer.from_str(tokenizer.definition)
        if len(state["cache"]) > CACHE_ENTRIES:
            state["cache"].clear()
        pre_tokens, offsets = tokenizer.pre_tokens(texts)
        pre_tokens = pre_tokens.dictionary_encode()
        distinct = pre_tokens.dictionary.to_numpy(zero_copy_only=False)
        lengths = _look_up_lengths(broadcast_table.value, distinct)
        lengths[lengths == 0] = _look_up_lengths(state["cache"], distinct[lengths == 0])
        misses = distinct[lengths == 0].tolist()
        lengths[lengths == 0] = miss_lengths = _encoded_lengths(
            state["encoder"], misses
        )
        state["cache"] |= {
            key: n
            for key, n in zip(misses, miss_lengths)
            if len(key) <= MAX_ENTRY_LENGTH
        }
        prefix_sums = np.concatenate([[0], lengths.take(pre_tokens.indices).cumsum()])
        return pa.array(np.diff(prefix_sums[offsets]))

    return docs.withColumns(
        {
            "n_bytes": F.octet_length(text_or_empty()).cast("long"),
            "n_tokens": make_text_udf(look_up_token_counts, "BIGINT")("text"),
        }
    )
