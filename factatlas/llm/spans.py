"""Stretches of a text, by built-in expressions. Offsets count code points; ends are exclusive."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from factatlas.functions.columns import let, cumulative_max, running_sums

MATCHES_SCHEMA = "ARRAY<STRUCT<text: STRING, start: INT, end: INT>>"


def find_matches_with_offsets(text: Column, pattern: str) -> Column:
    """``text``, ``start`` and ``end`` of the leftmost, non-overlapping matches of a pattern.

    The pattern must not match the empty text. Offsets are summed up from the lengths of the matches
    and of the gaps between them, so a text is read at most twice however many matches it has.
    """

    def described(matches: Column, gaps: Column) -> Column:
        def match_before(end: Column, at: Column) -> Column:
            start = end - F.length(matches[at])
            return F.struct(
                matches[at].alias("text"), start.alias("start"), end.alias("end")
            )

        steps = F.transform(
            matches, lambda match, at: F.length(gaps[at]) + F.length(match)
        )
        return F.transform(let(steps, running_sums), match_before)

    def locate(matches: Column) -> Column:
        found = let(F.split(text, pattern), lambda gaps: described(matches, gaps))
        return F.when(F.size(matches) > 0, found).otherwise(
            F.array().cast(MATCHES_SCHEMA)
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate)


def encode_utf32(text: Column) -> Column:
    """A text in UTF-32, where an offset is found at once rather than by counting."""
    return F.encode(F.make_valid_utf8(text), "UTF-32")


def substring_utf32(wide: Column, start: Column, length: Column) -> Column:
    """A stretch of a ``widened`` text."""
    return F.decode(F.substring(wide, 4 * start + 1, 4 * length), "UTF-32")


def mask_spans(text: Column, spans: Column) -> Column:
    """A text with each span replaced by ``[kind]``; overlapping ones by that of the first."""

    def rebuild(wide: Column, ordered: Column, reached: Column) -> Column:
        def piece(covered_until: Column, at: Column) -> Column:
            span = F.get(ordered, at)
            length = (
                F.coalesce(span["start"], F.shiftright(F.length(wide), 2))
                - covered_until
            )
            mask = F.when(length >= 0, F.concat(F.lit("["), span["kind"], F.lit("]")))
            return F.concat_ws("", substring_utf32(wide, covered_until, length), mask)

        return F.array_join(F.transform(F.array_prepend(reached, 0), piece), "")

    def mask_all(ordered: Column) -> Column:
        reached = cumulative_max(ordered["end"])
        return let(encode_utf32(text), lambda wide: rebuild(wide, ordered, reached))

    by_start = F.array_sort(spans, lambda one, other: one["start"] - other["start"])
    return F.when(F.size(spans) > 0, let(by_start, mask_all)).otherwise(text)
