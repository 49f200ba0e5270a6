"""Finding and masking personal data with built-in expressions, and without a shuffle.

A regular expression proposes spans, a validator such as a checksum confirms them, and words in
their vicinity raise or lower their score. Offsets count code points, and ends are exclusive.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factatlas.functions.columns import with_optimizer_barrier, let
from factatlas.llm.spans import (
    substring_utf32,
    find_matches_with_offsets,
    mask_spans,
    encode_utf32,
)
from factatlas.llm.tables import text_or_empty

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
POSITIVE_CONTEXT_BONUS = 0.3
NEGATIVE_CONTEXT_PENALTY = 0.2
# Words that mark a number as some other kind of identifier.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)

# The countries whose IBANs have each length, by ISO 13616's registry.
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

SPANS_TYPE = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT, score: DOUBLE>>"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether the digits of a text have the check digit of a payment card."""

    def weighted(digit: Column, place: Column) -> Column:
        value = digit.cast("int") * (1 + place % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    terms = F.transform(
        F.reverse(F.regexp_extract_all(number, F.lit("[0-9]"), 0)), weighted
    )
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Whether the letters and digits of a text have the check digits of an IBAN."""
    rotated = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))

    def append(remainder: Column, symbol: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(symbol, 36, 10)).cast("int") % 97
        )

    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[A-Z0-9]"), 0), F.lit(0), append
        )
        == 1
    )


def _build_iban_pattern() -> str:
    """An IBAN ends at its country's length, so that it takes in no word or number after it."""
    by_country = (
        f"(?<={countries.replace(' ', '|')})(?: ?[A-Z0-9]){{{length - 2}}}"
        for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
    )
    any_length = "[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
    return rf"[A-Z](?<![A-Za-z0-9].)[A-Z](?=[0-9]{{2}})(?:{'|'.join(by_country)}|{any_length})\b"


def _is_ip_address(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: part.cast("double") <= 255)


def _is_card_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(13, 19) & passes_luhn(match)


def _is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def _is_assignable_ssn(match: Column) -> Column:
    return ~match.rlike("^(?:000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data.

    Attributes:
        kind: The name that its spans get.
        pattern: A Java regular expression that cannot match the empty text. Its leftmost,
            non-overlapping matches are proposed; a rejected one is not tried again in part.
        score: The score of a confirmed match without any context.
        context: Lower-case words that speak for a match close to them.
        validator: Whether a matched text is genuine.
    """

    kind: str
    pattern: str
    score: float
    context: Sequence[str] = ()
    validator: Callable[[Column], Column] | None = None


# The patterns are possessive and start only where a run of their characters starts. They thus
# take linear time and no stack on long runs of letters or digits.

# Kinds whose form is proof enough: no context takes them below MIN_SCORE.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("contact", "email", "mail", "mailto"),
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.7,
        ("address", "client", "host", "ip"),
        _is_ip_address,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        ("amex", "card", "credit", "debit", "mastercard", "visa"),
        _is_card_number,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        ("call", "fax", "mobile", "phone", "tel", "telephone"),
        _is_phone_number,
    ),
)

# Kinds that context can tip either way.
MEDIUM_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "iban",
        _build_iban_pattern(),
        0.6,
        ("account", "bank", "iban", "transfer"),
        passes_mod_97,
    ),
    # A card number beside another number, with which it would run together as a "card".
    Recognizer(
        "listed_card",
        r"[0-9]{16}(?<![0-9]{17})(?:(?=[ -][0-9]{4})|(?<=[0-9]{4}[ -][0-9]{16})(?![0-9]))",
        0.6,
        ("amex", "card", "cards", "credit", "debit", "mastercard", "visa"),
        passes_luhn,
    ),
    Recognizer(
        "ssn",
        r"[0-9]{3}(?<![0-9-]{4})-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        0.4,
        ("social security", "ssn"),
        _is_assignable_ssn,
    ),
    Recognizer(
        "local_phone",
        r"(?:\([0-9]{3}\) ?|[0-9]{3}(?<![0-9]{4})[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        0.3,
        ("call", "fax", "mobile", "phone", "tel", "telephone"),
    ),
)

RECOGNIZERS = HIGH_CONFIDENCE_RECOGNIZERS + MEDIUM_CONFIDENCE_RECOGNIZERS


def _has_context_word(vicinity: Column, words: Sequence[str]) -> Column:
    quoted = "|".join(rf"\Q{word}\E" for word in words)
    return vicinity.rlike(rf"\b(?:{quoted})\b").cast("int") if words else F.lit(0)


def _score_match(recognizer: Recognizer, wide: Column, match: Column) -> Column:
    """The score of a confirmed match, by the characters around it in the ``widened`` text."""
    reach = F.least(match["start"], F.lit(CONTEXT_CHARS))
    before = substring_utf32(wide, match["start"] - reach, reach)
    vicinity = F.lower(
        F.concat_ws(
            " ", before, substring_utf32(wide, match["end"], F.lit(CONTEXT_CHARS))
        )
    )
    support = POSITIVE_CONTEXT_BONUS * _has_context_word(vicinity, recognizer.context)
    doubt = NEGATIVE_CONTEXT_PENALTY * _has_context_word(
        vicinity, NEGATIVE_CONTEXT_WORDS
    )
    return F.round(F.least(recognizer.score + support - doubt, F.lit(1.0)), 6)


def _find_spans_for_recognizer(text: Column, recognizer: Recognizer) -> Column:
    def span(wide: Column, match: Column) -> Column:
        kind = F.lit(recognizer.kind)
        score = _score_match(recognizer, wide, match)
        return F.struct(kind, match["start"], match["end"], score)

    def scored(confirmed: Column) -> Column:
        spans = let(
            encode_utf32(text),
            lambda wide: F.transform(confirmed, lambda one: span(wide, one)),
        )
        return F.when(F.size(confirmed) > 0, spans.cast(SPANS_TYPE)).otherwise(
            F.array().cast(SPANS_TYPE)
        )

    matches = find_matches_with_offsets(text, recognizer.pattern)
    if recognizer.validator:
        matches = F.filter(matches, lambda match: recognizer.validator(match["text"]))
    return let(matches, scored)


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``spans``: ``kind``, ``start``, ``end`` and ``score`` of all personal data in ``text``.

    Spans are in the order of the recognizers and then of their starts. Those of different kinds
    may overlap. Texts are read whole; a null or empty one has no spans. Every row gives one row,
    repeated or not, and keeps its columns, apart from one that was called ``spans`` already.
    """
    found = F.concat(
        *(_find_spans_for_recognizer(text_or_empty(), kind) for kind in recognizers)
    )
    accepted = F.filter(found, lambda span: span["score"] >= min_score)
    return docs.withColumn("spans", with_optimizer_barrier(accepted))


def mask_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """``find_personal_data``, with the spans masked in ``text``. A null text stays null."""
    found = find_pii(docs, recognizers, min_score)
    return found.withColumn("text", mask_spans(F.col("text"), F.col("spans")))
