"""Regex patterns for the simple query syntaxes, each of which has a dedicated search."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factatlas.operators.documents import DEFAULT_FIELD
from factatlas.schemas import NUMERIC_FACTS

_WORD_PATTERN = r"(?!(?:AND|OR|NOT)(?![\p{L}\p{N}]))[\p{L}\p{N}]++"
_NUMBER_PATTERN = r"[0-9]+(?:\.[0-9]+)?"
_BOOSTED_TERM_PATTERN = rf"{_WORD_PATTERN}(?:\^{_NUMBER_PATTERN})?"
_OPERAND_PATTERN = rf"(?:\( *+)*+{_WORD_PATTERN}(?: *+\))*+"
_BOUND_PATTERN = r"[\p{L}\p{N}.]+"

FIELD = rf"\w+:(?:{_WORD_PATTERN}|\( *+{_WORD_PATTERN}(?: ++{_WORD_PATTERN})*+ *+\))"
BOOLEAN = rf"(?=.*[-+])[-+]?{_WORD_PATTERN}(?: ++[-+]?{_WORD_PATTERN})*+"
GROUPED = rf"{_OPERAND_PATTERN}(?: ++(?:OR|AND(?: ++NOT)?) ++{_OPERAND_PATTERN})++"
BOOSTED = rf"(?=.*\^){_BOOSTED_TERM_PATTERN}(?: ++{_BOOSTED_TERM_PATTERN})*+"
PHRASE = r'"[^"]*"'
NEAR = r'"[^"]*"~[0-9]+'
WILDCARD = r"[\p{L}\p{N}]++[*?][\p{L}\p{N}*?]*"
REGEX = r"/[^/]*/"
SUBSTRING = rf"(?=.{{3}}){_WORD_PATTERN}"
FUZZY = rf"{_WORD_PATTERN}~[012]?"
RANGE = rf"(?:\w+:)?[\[{{]{_BOUND_PATTERN} TO {_BOUND_PATTERN}[\]}}]"
NUMERIC_RANGE = (
    rf"(?:{'|'.join(NUMERIC_FACTS)}):[\[{{]{_NUMBER_PATTERN} TO {_NUMBER_PATTERN}[\]}}]"
)
ALL_EXCEPT = rf"\*:\*(?: ++-{_WORD_PATTERN})*+"

# Captures the opening bracket, both bounds and the closing bracket of any range.
RANGE_PARTS = r"([\[{])\s*([^\s\]}]+)\s+TO\s+([^\s\]}]+)\s*([\]}])"


def matches_syntax(pattern: str) -> Column:
    """Return whether the entire ``query`` matches ``pattern``."""
    return F.col("query").rlike(rf"^(?:{pattern})\z")


def filter_by_syntax(queries: DataFrame, pattern: str) -> DataFrame:
    """Return the rows whose entire ``query`` matches ``pattern``."""
    return queries.where(matches_syntax(pattern))


def extract_field_name() -> Column:
    """The field that the row's ``query`` starts with, as in ``capital:mira``, or the default."""
    field_name = F.regexp_extract("query", r"^(\w+):", 1)
    return F.when(field_name == "", DEFAULT_FIELD).otherwise(field_name)


def parse_range_bounds(column: str) -> dict[str, Column]:
    """Parse a range like ``[a TO b}`` into ``low``, ``high``, ``with_low`` and ``with_high``.

    A ``*`` means unbounded and is returned as null.
    """
    opening, low, high, closing = (
        F.regexp_extract(column, RANGE_PARTS, n) for n in (1, 2, 3, 4)
    )
    return {
        "low": F.when(low != "*", F.lower(low)),
        "high": F.when(high != "*", F.lower(high)),
        "with_low": opening == "[",
        "with_high": closing == "]",
    }
