"""Parse legacy record files, where each line is a Python 2 literal of a title and its records.

*Regular* lines, in the format the legacy jobs wrote, are converted to JSON and parsed in the JVM.
Literals in any other format fall back to Python's own parser.
"""

import ast
import re
import warnings

from pyspark.sql import Column
from pyspark.sql import functions as F

from factatlas.functions.batched import make_batched_udf
from factatlas.functions.columns import let
from factatlas.schemas import FACT_COLUMNS_DDL, FACTS, NUMERIC_FACTS, TEXT_FACTS

ENTRY_SCHEMA = f"title STRING, records ARRAY<STRUCT<{FACT_COLUMNS_DDL}>>"

# Python escapes that are invalid in JSON or interfere with quote matching, in replacement order.
JSON_ESCAPES = {"\\\\": r"\u005c", r"\'": r"\u0027", r"\"": r"\u0022", r"\x": r"\u00"}


def _comma_separated_pattern(item: str) -> str:
    return f"(?:{item}(?:, ?{item})*+)"


# Grammar of a regular line after JSON_ESCAPES has been applied.
_CHARACTERS = r"""[^'"\\\x00-\x1f]++|\\[nrt]|\\u(?![dD][89a-fA-F])\p{XDigit}{4}"""
_STRING = rf"""u?(?:'(?:{_CHARACTERS})*+'|"(?:{_CHARACTERS}|')*+")"""
_NUMBER = r"-?(?:0|[1-9][0-9]{0,17})(?:\.[0-9]{1,30})?(?:e[-+]?[0-9]{1,2})?"
_SCALAR_FACT = rf"u?'(?:{'|'.join(FACTS)})': ?(?:{_STRING}|{_NUMBER}|None)"
_FACT = rf"(?:{_SCALAR_FACT}|u?'languages': ?\[{_comma_separated_pattern(_STRING)}?\])"
_RECORD = rf"\{{{_comma_separated_pattern(_FACT)}?\}}"
REGULAR_LINE = rf"\A\({_STRING}, ?\[{_comma_separated_pattern(_RECORD)}\]\)\s*+\z"

# Matches a fact whose value is None or has the wrong type. The key is captured in group 1 or 2.
INVALID_FACT_VALUE = (
    rf"""("(?:{'|'.join(TEXT_FACTS)}|languages)":) ?(?:None|{_NUMBER})"""
    rf"""|("(?:{'|'.join(NUMERIC_FACTS)}|languages)":) ?(?:None|"[^"]*+")"""
)

STRING_OR_LONG = re.compile(
    r"""('(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+")|(?<![\w.])(\d+)[lL]\b"""
)


def _coerce_string(value: object) -> str | None:
    if not isinstance(value, str):
        return None
    # Combine escaped surrogate pairs. A lone surrogate has no UTF-8 encoding and becomes U+FFFD.
    return value.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _coerce_float(value: object) -> float | None:
    # Convert via str so that an oversized integer becomes infinity instead of raising.
    return float(str(value)) if type(value) in (int, float) else None


def _coerce_string_list(value: object) -> list[str] | None:
    if not isinstance(value, list):
        return None
    return [_coerce_string(item) for item in value if isinstance(item, str)]


def _normalize_record(facts: dict) -> dict:
    return {
        **{fact: _coerce_string(facts.get(fact)) for fact in TEXT_FACTS},
        **{fact: _coerce_float(facts.get(fact)) for fact in NUMERIC_FACTS},
        "languages": _coerce_string_list(facts.get("languages")),
    }


def read_literal(line: str | None) -> dict | None:
    """Parse a line into its title and typed records without executing it; None if malformed."""
    source = STRING_OR_LONG.sub(r"\1\2", line or "").strip()
    try:
        with warnings.catch_warnings(action="ignore"):
            value = ast.literal_eval(source)
        match value:
            case tuple([str(title), list([_, *_] as records)]):
                if all(isinstance(facts, dict) for facts in records):
                    return {
                        "title": _coerce_string(title),
                        "records": list(map(_normalize_record, records)),
                    }
    except (SyntaxError, ValueError, TypeError, MemoryError, RecursionError):
        pass
    return None


def parse_literal(line: Column) -> Column:
    """Parse a line into a struct of ``title`` and ``records``, or null if it is malformed."""
    return make_batched_udf(read_literal, ENTRY_SCHEMA)(line)


def may_be_literal(line: Column) -> Column:
    """Return false for lines that cannot be parsed, such as log lines and most truncated lines."""
    end_of_records = r"(?U)\}[\s,)]*+\][\s,)]*+\z"
    return line.rlike(end_of_records) | (line.contains("}") & line.contains("#"))


def parse_regular_literal(line: Column) -> Column:
    """Like ``parse_literal``, but parse regular lines in the JVM and return null for all others."""
    for python_escape, json_escape in JSON_ESCAPES.items():
        line = F.replace(line, F.lit(python_escape), F.lit(json_escape))

    def convert_to_json(normalized: Column) -> Column:
        double_quoted = F.regexp_replace(
            normalized, """u?(?:'([^']*+)'|"([^"]*+)")""", '"$1$2"'
        )
        sanitized = F.regexp_replace(double_quoted, INVALID_FACT_VALUE, "$1$2null")
        json_text = F.regexp_replace(
            sanitized, r'(?s)\A\(("[^"]*+"),(.*)\)', '{"title":$1,"records":$2}'
        )
        return F.when(normalized.rlike(REGULAR_LINE), json_text)

    return F.from_json(let(line, convert_to_json), ENTRY_SCHEMA)
