"""Tests for PII patterns, checksums and context. All values are synthetic or published samples."""

import random
import re

from factatlas.llm import pii
from factatlas.llm.pii import HIGH_CONFIDENCE_RECOGNIZERS, find_pii, mask_pii
from tests.llm import naive
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support.compare import assert_rows_equal, get_physical_plan, collect_rows

CARD_NUMBER = "4111111111111111"
FRAGMENTS = [
    *"@@..--+ _%()0125aZé😀\n",
    *(
        CARD_NUMBER,
        "4111 1111-1111 1111",
        "10.0.0.255",
        "256",
        "+1 (555) 010-0199",
        "a@b.c",
        " order ",
    ),
]


def detect_spans_by_text(spark, texts, **options):
    detections = find_pii(documents(spark, enumerate(texts)), **options)
    return dict(collect_rows(detections, "text", "spans"))


def test_high_confidence_recognizers_match_reference_patterns(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 30))) for _ in range(4000)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "0001.2.3.4",
        "9" * 400 + ".1.1.1",
    ]
    for text, spans in detect_spans_by_text(
        spark, texts, recognizers=HIGH_CONFIDENCE_RECOGNIZERS
    ).items():
        assert [
            (s["kind"], s["start"], s["end"]) for s in spans
        ] == naive.find_base_pii_spans(text)


def test_medium_confidence_recognizers_use_checksums_and_context(spark):
    expected = {
        "pay GB82 WEST 1234 5698 7654 32 now": [("iban", 0.6)],
        "Bank: DE89370400440532013000.": [("iban", 0.9)],
        "Bank: DE88370400440532013000.": [],
        "SSN 078-05-1120": [("ssn", 0.7)],
        "part 078-05-1120": [],
        "SSN 000-05-1120": [],
        "call (555) 010-0199": [("local_phone", 0.6)],
        "call about order 555-010-0199": [],
        f"call{' ' * 50}555-010-0199": [],
        f"{CARD_NUMBER} is my Visa": [("card", 1.0)],
        f"invoice {CARD_NUMBER}": [("card", 0.6)],
        f"{CARD_NUMBER} {CARD_NUMBER} 4111111111111112": [
            ("listed_card", 0.6),
            ("listed_card", 0.6),
        ],
    }
    actual = detect_spans_by_text(spark, expected)
    assert {
        text: [(s["kind"], s["score"]) for s in actual[text]] for text in actual
    } == expected


def expected_likely_spans(text):
    """Yield the expected medium-confidence spans and their scores, computed in plain Python."""

    def is_valid(kind, match):
        if kind == "iban":
            compact = match.replace(" ", "")
            return (
                int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97
                == 1
            )
        if kind == "ssn":
            area, group, serial = map(int, match.split("-"))
            return 0 < area < 900 and area != 666 and group > 0 and serial > 0
        return kind == "local_phone" or naive.passes_luhn(match)

    for recognizer in pii.MEDIUM_CONFIDENCE_RECOGNIZERS:
        for match in re.finditer(recognizer.pattern, text):
            context = (
                f"{text[: match.start()][-40:]} {text[match.end() :][:40]}".lower()
            )
            has_positive_context, has_negative_context = (
                bool(re.search(rf"\b({'|'.join(words)})\b", context))
                for words in (recognizer.context, pii.NEGATIVE_CONTEXT_WORDS)
            )
            if is_valid(recognizer.kind, match[0]):
                yield recognizer.kind, *match.span(), round(
                    recognizer.score
                    + 0.3 * has_positive_context
                    - 0.2 * has_negative_context,
                    6,
                )


def test_medium_confidence_scores_match_reference(spark):
    rng = random.Random(2)
    numbers = [
        "555-010-0199",
        "078-05-1120",
        "666-05-1120",
        CARD_NUMBER,
        "BE68 5390 0754 7034",
        "1234",
    ]
    words = [
        *numbers,
        "DE89370400440532013000",
        "Call",
        "ssn",
        "order",
        "IBAN",
        "EUR",
        "é😀",
        "-",
    ]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 14))) for _ in range(2000)]
    actual = detect_spans_by_text(
        spark, texts, recognizers=pii.MEDIUM_CONFIDENCE_RECOGNIZERS, min_score=0
    )
    for text, spans in actual.items():
        assert [tuple(span.values()) for span in spans] == list(
            expected_likely_spans(text)
        )


def test_adjacent_tokens_do_not_break_context_or_checksum_validation(spark):
    expected = {
        "call 555-010-0199 or 555-010-0198": "call [local_phone] or [local_phone]",
        "SSN 078-05-1120, 219-09-9999": "SSN [ssn], [ssn]",
        "IBAN BE68 5390 0754 7034 BIC GEBABEBB": "IBAN [iban] BIC GEBABEBB",
        "pay ES9121000418450200051332 EUR 50": "pay [iban] EUR 50",
        "BE68 5390 0754 7034 BE68 5390 0754 7034": "[iban] [iban]",
    }
    masked = mask_pii(documents(spark, enumerate(expected)))
    assert_rows_equal(masked.select("doc_id", "text"), enumerate(expected.values()))


def test_handles_long_runs_and_many_matches_without_overflow_or_slowdown(spark):
    texts = ["7" * 500_000, "7 " * 300_000, "a" * 500_000, "a@" + "b." * 200_000]
    texts.append("é a@b.co" * 30_000)
    actual = detect_spans_by_text(spark, texts)
    assert [len(actual[text]) for text in texts] == [0, 0, 0, 1, 30_000]
    assert actual[texts[-1]][-1]["end"] == len(texts[-1])


def test_masking_handles_edge_case_rows(spark):
    texts = {
        None: None,
        "": "",
        "nothing here": "nothing here",
        f"😀 {CARD_NUMBER}, é a@b.co": "😀 [card], é [email]",
        "x10.0.0.1@b.co and 10.0.0.2!": "[email] and [ip]!",
        "10.0.0.1+1 555 010 0199": "[ip][phone]",
    }
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts] * 2)
    )
    masked = mask_pii(docs)
    assert masked.columns == docs.columns
    assert_rows_equal(masked.select("text"), [(text,) for text in texts.values()] * 2)
    assert not any(
        node in get_physical_plan(masked) for node in ("Exchange", "Python", "Arrow")
    )


def test_empty_input_returns_no_rows(spark):
    assert mask_pii(documents(spark, [])).isEmpty()
