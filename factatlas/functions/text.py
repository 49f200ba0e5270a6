"""Tokenization, edit distance, and string formatting of typed facts."""

import math
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from factatlas.functions.columns import let
from factatlas.schemas import NUMERIC_FACTS

# Runs of letters, marks and digits, which may be joined by single apostrophes or dots.
# Possessive quantifiers keep the regex engine from recursing on very long tokens.
TOKEN = r"[\p{L}\p{M}\p{N}_]++(?:['.][\p{L}\p{M}\p{N}_]++)*+"

# Scripts tokenized one character at a time, and Katakana including its long vowel mark.
UNIGRAM_SCRIPTS = r"\p{IsHan}\p{IsHiragana}"
KATAKANA = r"\p{IsKatakana}\u30FC"
SPACE_DELIMITED_CHAR = rf"[\p{{L}}\p{{M}}\p{{N}}_&&[^{UNIGRAM_SCRIPTS}{KATAKANA}]]"


class Analyser(Enum):
    """A tokenization strategy. An index uses the same one for its documents and all queries.

    ``WORDS`` treats a sentence without spaces as a single token. ``UNSPACED`` splits Chinese and
    Japanese at Unicode's default word boundaries: after each Han or Hiragana character, and around
    each run of Katakana. Both produce the same tokens for other text.
    """

    WORDS = TOKEN
    UNSPACED = rf"[{UNIGRAM_SCRIPTS}]|[{KATAKANA}]++|{SPACE_DELIMITED_CHAR}++(?:['.]{SPACE_DELIMITED_CHAR}++)*+"

    def tokens(self, text: Column | str) -> Column:
        """Split text into lowercase tokens, preserving their order."""
        return F.regexp_extract_all(F.lower(text), F.lit(self.value), 0)


def tokens(text: Column | str) -> Column:
    """Split text into lowercase tokens with the ``WORDS`` analyser, preserving their order."""
    return Analyser.WORDS.tokens(text)


def distinct_tokens(text: Column | str) -> Column:
    """Tokenize text and remove duplicate tokens."""
    return F.array_distinct(tokens(text))


def osa_distance(left: Column, right: Column, max_distance: int) -> Column:
    """Return the optimal string alignment distance, or null above a small ``max_distance``.

    An adjacent transposition counts as one edit, and no character is edited twice. The first
    mismatch always requires an edit, so all four operations are tried there and the remaining
    suffixes are compared recursively with one edit fewer allowed.
    """
    if max_distance == 0:
        return F.when(left == right, 0)

    def distance_from_mismatch(pos: Column) -> Column:
        def suffix_distance(offsets: Column) -> Column:
            suffixes = F.substr(left, pos + offsets[0]), F.substr(
                right, pos + offsets[1]
            )
            return osa_distance(*suffixes, max_distance - 1)

        is_swap = F.substring(left, pos, 2) == F.reverse(F.substring(right, pos, 2))
        # Characters consumed from each string by a substitution, deletion, insertion or swap.
        edits = F.array(
            F.lit([1, 1]), F.lit([1, 0]), F.lit([0, 1]), F.when(is_swap, F.lit([2, 2]))
        )
        return F.when(pos == 0, 0).otherwise(
            F.array_min(F.transform(edits, suffix_distance)) + 1
        )

    char_matches = F.zip_with(F.split(left, ""), F.split(right, ""), F.equal_null)
    return let(
        F.array_position(char_matches, False).cast("int"), distance_from_mismatch
    )


def is_finite(number: Column | str) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(number) < math.inf


def positive_finite_or_null(number: str) -> Column:
    """Return the column's value if it is finite and positive, otherwise null."""
    return F.when((F.col(number) > 0) & is_finite(number), F.col(number))


def rendered(fact: str) -> Column:
    """Format a fact column as a string for indexing and display.

    Numbers become plain decimals of up to six places, so that a search for 1000 finds 1000.0.
    """
    if fact in NUMERIC_FACTS:
        decimal = F.call_function("format_number", F.col(fact), F.lit("0.######"))
        # Negative values that round to zero would otherwise be formatted as "-0".
        return F.when(F.abs(fact) <= 5e-7, "0").when(is_finite(fact), decimal)
    return F.array_join(fact, " ") if fact == "languages" else F.col(fact)
