"""Extraction, cleaning and numeric parsing of infobox parameter values."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from factatlas.functions.columns import lookup_value
from factatlas.functions.markup import LINK, strip_spans

NEXT_PARAMETER = r"(?s)\|\s*\w+\s*=.*"
# Formatting-only templates: trend arrows, wrappers and lists.
NOISE_TEMPLATE = (
    r"(?i)\{\{\s*(?:(?:in|de)crease(?:neutral|positive|negative)?"
    r"|steady|hidden|nowrap|[a-z]* ?list)\s*(?:\||\}\}|\z)"
)
TRAILING_REMARK = r"(?s)(?:\{\{|\().*"
PUNCTUATION = r"[\[\]{}(),]|'{2,}"

BARE_NUMBER = r"^\$?\s*([0-9]+(?:\.[0-9]*)?)\z"
SCALED_NUMBER = r"^[^0-9]*([0-9]+(?:\.[0-9]*)?)\s*(million|billion|trillion)"
SCALE_EXPONENTS = {"million": "e6", "billion": "e9", "trillion": "e12"}

LANGUAGE_PHRASE = r"[A-Z][a-z]++ language"
# Words that can precede "language" but are not language names.
GENERIC_LANGUAGE_WORDS = tuple("""
    Official Two The These Minority National Other Common If Regional
    Native Spoken Endangered First Last Second What Local Recognised Known
    """.split())


def assignment_pattern(params: Sequence[str]) -> str:
    """Build a regex that matches ``| name =`` for any of these exact parameter names."""
    return rf"\|[ \t]*(?:{'|'.join(map(re.escape, params))})[ \t]*="


def extract_assignment_lines(text: Column | str, params: Sequence[str]) -> Column:
    """Extract the lines that assign any of the given parameters.

    A long article is then scanned only once, regardless of how many parameters are read from it.
    """
    pattern = assignment_pattern(params) + r"[^\n]*"
    return F.array_join(F.regexp_extract_all(text, F.lit(pattern), 0), "\n")


def extract_raw_values(text: Column | str, param: str) -> Column:
    """Extract every value assigned to a parameter, each up to the end of its line."""
    return F.regexp_extract_all(
        text, F.lit(assignment_pattern([param]) + r"([^\n]*)"), 1
    )


def strip_noise_templates(value: Column | str) -> Column:
    """Remove the names of formatting-only templates, keeping their content."""
    return F.regexp_replace(value, NOISE_TEMPLATE, " ")


def without_punctuation(value: Column | str) -> Column:
    """Strip brackets, commas and emphasis markup and normalize whitespace; null if empty."""
    normalized = F.regexp_replace(
        F.regexp_replace(value, PUNCTUATION, ""), r"[|\s]+", " "
    )
    return null_if_empty(F.trim(normalized))


def null_if_empty(text: Column) -> Column:
    """Convert an empty string to null. Unlike ``nullif``, this evaluates its argument only once."""
    return F.get(F.array_remove(F.array(text), ""), 0)


def cleaned(value: Column | str) -> Column:
    """Convert a raw value to plain text: ``[[Mira Port|Mira]] (seat)`` becomes ``Mira Port``."""
    denoised = strip_noise_templates(F.regexp_replace(value, NEXT_PARAMETER, ""))
    unlinked = strip_spans(denoised, LINK)
    return without_punctuation(F.regexp_replace(unlinked, TRAILING_REMARK, ""))


def quantity(value: Column | str) -> Column:
    """Parse a cleaned value as a double, or return null if it cannot be parsed.

    The scale is appended as an exponent rather than multiplied in, which keeps the result exact.
    """
    exponent = lookup_value(SCALE_EXPONENTS, F.regexp_extract(value, SCALED_NUMBER, 2))
    scaled = F.concat(F.regexp_extract(value, SCALED_NUMBER, 1), exponent)
    unscaled = null_if_empty(F.regexp_extract(value, BARE_NUMBER, 1))
    return F.coalesce(unscaled, scaled).try_cast("double")


def quantity_form(value: Column | str) -> Column:
    """Classify a cleaned value's number format: bare, a scale word, empty or unreadable."""
    return (
        F.when(F.isnull(value), "empty")
        .when(F.regexp_like(value, F.lit(BARE_NUMBER)), "bare")
        .when(
            F.regexp_like(value, F.lit(SCALED_NUMBER)),
            F.regexp_extract(value, SCALED_NUMBER, 2),
        )
        .otherwise("unreadable")
    )


def extract_language_phrases(text: Column | str) -> Column:
    """Every phrase like ``French language`` in a text, repeats and generic ones included."""
    return F.regexp_extract_all(text, F.lit(LANGUAGE_PHRASE), 0)


def filter_language_names(
    phrases: Column | str, generic_words: Sequence[str] = GENERIC_LANGUAGE_WORDS
) -> Column:
    """Remove generic language phrases, then deduplicate and sort the rest."""
    generic_phrases = F.split(
        F.lit(",".join(f"{word} language" for word in generic_words)), ","
    )
    return F.sort_array(F.array_except(phrases, generic_phrases))
