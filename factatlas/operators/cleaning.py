"""Individual cleaning rules, each of which replaces one column of any DataFrame.

Extraction applies the same expressions in a single projection.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factatlas.functions import markup, values
from factatlas.profiles import COUNTRY


def decode_entities(rows: DataFrame, column: str) -> DataFrame:
    """Decode named and numeric HTML entities, exactly once."""
    return rows.withColumn(column, markup.decoded(column))


def strip_tags(rows: DataFrame, column: str) -> DataFrame:
    """Remove comments, footnotes and tags, preserving the text between ordinary tags."""
    return rows.withColumn(column, markup.without_tags(column))


def strip_param_names(
    rows: DataFrame, column: str, params: Sequence[str] = tuple(COUNTRY.params)
) -> DataFrame:
    """Remove ``| name =`` for the given parameters; the pipe is optional at the start of a line."""
    line_start_pattern = rf"(?m)^[ \t]*(?:{'|'.join(map(re.escape, params))})[ \t]*="
    pattern = f"{values.assignment_pattern(params)}|{line_start_pattern}"
    return rows.withColumn(column, F.regexp_replace(column, pattern, ""))


def strip_noise(rows: DataFrame, column: str) -> DataFrame:
    """Remove trend arrows and the names of list and wrapper templates."""
    return rows.withColumn(column, values.strip_noise_templates(column))


def strip_punctuation(rows: DataFrame, column: str) -> DataFrame:
    """Remove brackets, commas and emphasis markup, and normalize whitespace."""
    return rows.withColumn(column, values.without_punctuation(column))


def merge_matches(rows: DataFrame, column: str) -> DataFrame:
    """Clean and concatenate an array of raw values; an empty result becomes null."""
    merged = F.array_join(F.transform(column, values.cleaned), " ")
    return rows.withColumn(column, values.null_if_empty(merged))


def parse_quantity(rows: DataFrame, column: str) -> DataFrame:
    """Parse cleaned values as numbers, applying million, billion or trillion multipliers."""
    return rows.withColumn(column, values.quantity(column))


def distinct_matches(rows: DataFrame, column: str) -> DataFrame:
    """Deduplicate and sort an array column."""
    return rows.withColumn(column, F.sort_array(F.array_distinct(column)))


def drop_generic_languages(
    rows: DataFrame,
    column: str,
    generic_words: Sequence[str] = values.GENERIC_LANGUAGE_WORDS,
) -> DataFrame:
    """Remove phrases such as ``Official language`` from an array of language phrases."""
    return rows.withColumn(column, values.filter_language_names(column, generic_words))
