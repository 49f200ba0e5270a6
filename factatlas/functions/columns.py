"""General-purpose column expression helpers."""

import heapq
import json
from collections.abc import Callable, Collection, Mapping
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cap the range predicates per filter: every row the scan cannot skip is tested against all of them.
MAX_RANGES = 200


def hash_key(*columns: str) -> Column:
    """Hash columns into a 128-bit key that is cheap to shuffle and stable across task retries."""
    return F.unhex(F.substring(F.sha2(F.to_json(F.struct(*columns)), 256), 1, 32))


def lookup_value(
    mapping: Mapping[str, object], key: Column | str, value_type: str = "STRING"
) -> Column:
    """Look up a key in a small constant mapping, returning null if it is missing."""
    map_col = F.from_json(F.lit(json.dumps(mapping)), f"MAP<STRING, {value_type}>")
    return F.try_element_at(map_col, key)


def _build_in_sql(column: str, texts: Collection[str]) -> str:
    literals = ", ".join(f"string(X'{text.encode().hex()}')" for text in texts)
    return f"`{column}` IN ({literals})" if texts else "FALSE"


def isin_strings(column: str, texts: Collection[str]) -> Column:
    """Like ``isin`` for strings, but without making one JVM call per value."""
    return F.expr(_build_in_sql(column, texts))


def find_positions(array: str, texts: Collection[str]) -> Column:
    """Return the zero-based indices of the array elements that are in ``texts``."""
    positions_sql = f"transform(`{array}`, (item, n) -> IF({_build_in_sql('item', texts)}, n, NULL))"
    return F.array_compact(F.expr(positions_sql))


def in_id_blocks(column: str, blocks: Collection[int], bits: int = 0) -> Column:
    """Build a predicate for ``column >> bits`` being in ``blocks`` that allows page skipping.

    Parquet prunes pages using only the min and max of a long IN list, but evaluates each range
    predicate separately. Beyond ``MAX_RANGES``, ranges are merged across the smallest gaps.
    """
    sorted_ids = sorted(set(blocks))
    if not sorted_ids:
        return F.lit(False)
    gaps = {i: sorted_ids[i] - sorted_ids[i - 1] - 1 for i in range(1, len(sorted_ids))}
    split_points = sorted(
        heapq.nlargest(MAX_RANGES - 1, filter(gaps.get, gaps), gaps.get)
    )
    ranges = (
        (sorted_ids[start] << bits, ((sorted_ids[stop - 1] + 1) << bits) - 1)
        for start, stop in pairwise([0, *split_points, len(sorted_ids)])
    )
    # Bloom filters are only used for equality predicates.
    predicates = (
        f"= {low}" if low == high else f"BETWEEN {low} AND {high}"
        for low, high in ranges
    )
    range_filter = " OR ".join(f"`{column}` {predicate}" for predicate in predicates)
    exact_filter = (
        f"shiftright(bigint(`{column}`), {bits}) IN ({', '.join(map(str, sorted_ids))})"
    )
    return F.expr(f"({range_filter}) AND {exact_filter}")


def with_optimizer_barrier(value: Column) -> Column:
    """Prevent downstream filters and projections from re-evaluating an expensive expression.

    The optimizer inlines ordinary expressions into every filter it pushes down. Generator output
    is not inlined, so the value is wrapped in a single-row explode.
    """
    return F.explode_outer(F.array(value))


def slice_from(array: Column | str, start: Column | int) -> Column:
    """Slice an array from the one-based position ``start`` to its end."""
    return F.slice(array, start, F.size(array))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, no matter how often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def splice_replacements(
    text: Column | str, pattern: str, replacements: Column | str
) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``replacements``."""
    segments = F.zip_with(
        F.split(text, pattern), replacements, lambda a, b: F.concat_ws("", a, b)
    )
    return F.array_join(segments, "")


def replace_matches(
    text: Column, pattern: str, replace_fn: Callable[[Column], Column]
) -> Column:
    """Like ``regexp_replace``, but compute each replacement from the matched text."""
    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    return splice_replacements(text, pattern, F.transform(matches, replace_fn))


def _prefix_scan(
    values: Column | str, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an inclusive prefix scan, doubling the stride on each pass.

    Appending one element at a time would take quadratic time.
    """
    exponents = F.sequence(
        F.lit(0), F.log2(F.greatest(F.size(values), F.lit(1))).cast("int")
    )

    def scan_pass(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(x, acc[i - stride])),
        )

    return F.aggregate(exponents, values, scan_pass)


def running_sums(values: Column | str) -> Column:
    """Return the inclusive cumulative sum of an array."""
    return _prefix_scan(values, lambda a, b: a + b)


def cumulative_max(values: Column | str) -> Column:
    """Return the inclusive cumulative maximum of an array."""
    return _prefix_scan(values, F.greatest)
