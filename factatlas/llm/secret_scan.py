"""Finding and masking secrets with built-in expressions, and without a shuffle.

Secrets of a known form are found by rules. Any other long run of key characters is a secret if the
``character_models`` find it far likelier to be random than to be an ordinary identifier.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factatlas.functions.columns import with_optimizer_barrier, let
from factatlas.llm.character_models import CharacterModels
from factatlas.llm.spans import find_matches_with_offsets, mask_spans
from factatlas.llm.tables import text_or_empty

RANDOM_KIND = "random"
CANDIDATE_PATTERN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+={0,2}"
# Odds of some twenty thousand to one, as identifiers are far more common than keys.
MIN_EVIDENCE = 10.0


@dataclass(frozen=True)
class SecretRule:
    """One known form of secret.

    Attributes:
        kind: The name that its spans get.
        pattern: A Java regular expression that cannot match the empty text and does not look
            beyond its match. Each leftmost, non-overlapping match is a span as a whole.
        shortest: A match whose secret has fewer characters is dropped, and not tried again in part.
        group: The group of the pattern that holds the secret.
    """

    kind: str
    pattern: str
    shortest: int = 1
    group: int = 0


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([a-z0-9+/_.=-]++)""",
        shortest=8,
        group=1,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}+"),
    SecretRule("hex", r"[0-9a-f]{32,}+"),
)


def _make_span(match: Column, order: int, kind: str, evidence: Column) -> Column:
    """A span whose fields stand in the order by which spans are sorted."""
    return F.struct(
        match["start"].alias("start"),
        F.lit(order).alias("order"),
        match["end"].alias("end"),
        F.lit(kind).alias("kind"),
        evidence.cast("double").alias("evidence"),
    )


def _find_rule_spans(text: Column, rule: SecretRule, order: int) -> Column:
    def is_long_enough(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["text"], rule.pattern, rule.group))
            >= rule.shortest
        )

    matches = F.filter(find_matches_with_offsets(text, rule.pattern), is_long_enough)
    return F.transform(
        matches, lambda match: _make_span(match, order, rule.kind, F.lit(None))
    )


def _find_model_spans(
    text: Column, models: CharacterModels, min_evidence: float, order: int
) -> Column:
    def weighed(match: Column) -> Column:
        return _make_span(
            match,
            order,
            RANDOM_KIND,
            models.evidence(F.rtrim(match["text"], F.lit("="))),
        )

    candidates = F.transform(
        find_matches_with_offsets(text, CANDIDATE_PATTERN), weighed
    )
    return F.filter(candidates, lambda span: span["evidence"] >= min_evidence)


def _drop_duplicate_model_spans(ordered: Column) -> Column:
    """Drop each span of the models that only repeats the span of a rule just before it."""

    def is_new(span: Column, at: Column) -> Column:
        is_covered = F.get(ordered, at - 1)["end"] >= span["end"]
        return span["evidence"].isNull() | ~F.coalesce(is_covered, F.lit(False))

    return F.filter(ordered, is_new)


def find_secrets(
    docs: DataFrame,
    models: CharacterModels,
    rules: Sequence[SecretRule] = RULES,
    min_evidence: float = MIN_EVIDENCE,
) -> DataFrame:
    """Add ``spans``: ``kind``, ``start``, ``end`` and ``evidence`` of all secrets in ``text``.

    Spans are in the order of their starts, then of the rules. Those that the models add are of the
    kind ``random``, come last among equal starts and are the only ones with an ``evidence``. Spans
    of different kinds may overlap.

    Texts are read whole; a null or empty one has no spans. Every row gives one row, repeated or
    not, and keeps its columns, apart from one that was called ``spans`` already.
    """

    def shown(span: Column) -> Column:
        return F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end", "evidence"))
        )

    text = text_or_empty()
    known = (_find_rule_spans(text, rule, order) for order, rule in enumerate(rules))
    ordered = F.sort_array(
        F.concat(*known, _find_model_spans(text, models, min_evidence, len(rules)))
    )
    spans = F.transform(let(ordered, _drop_duplicate_model_spans), shown)
    return docs.withColumn("spans", with_optimizer_barrier(spans))


def mask_secrets(
    docs: DataFrame,
    models: CharacterModels,
    rules: Sequence[SecretRule] = RULES,
    min_evidence: float = MIN_EVIDENCE,
) -> DataFrame:
    """``find_secrets``, with the spans masked in ``text``. A null text stays null."""
    found = find_secrets(docs, models, rules, min_evidence)
    return found.withColumn("text", mask_spans(F.col("text"), F.col("spans")))
