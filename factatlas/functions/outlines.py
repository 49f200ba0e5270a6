r"""Extract the literal text that a regular expression requires, for prefiltering terms.

An *outline* is a pattern of literal runs separated by ``WILDCARD``. A term matches it if it starts
with the first run, ends with the last and contains all others; runs may overlap. Every regex match
also matches one of the regex's outlines: ``*land`` for ``\w+land``, and ``ab*abora`` for
``(ab)+ora``. Unsupported syntax becomes a wildcard, so outlines can prune a search but never cause
false negatives.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from factatlas.functions.columns import slice_from, let

WILDCARD = "*"
# An alternation that would multiply the outline count beyond this limit becomes a wildcard.
MAX_COMBINATIONS = 16

LITERAL = r"[\p{L}\p{M}\p{N}_']|\\[.'_]|\\Q[\p{L}\p{M}\p{N}_'.]++\\E(?![?*+{])"
# Terms never contain A-Z, so case-insensitive matching only lets A-Z in the regex match a-z.
ZERO_WIDTH = r"\(\?[ismd-]*+\)|[$^]|\\[ABGZz]|\\b(?!\{)"
ESCAPE = r"\\(?:[pPxNb]\{[^}]*+\}|k<\w++>|x\w\w|u\w{4}|[pPc]\w|[0-9]++|[^Qcux])"
NON_NESTED_CHAR_CLASS = r"\[\^?+\]?+(?:[^\[\]\\]|\\[^Qc])*+\]"
CHAR_CLASS = rf"\[\^?+\]?+(?:[^\[\]\\]|\\[^Qc]|{NON_NESTED_CHAR_CLASS})*+\]"
LOOK_AROUND = r"\(\?<?[=!]"
GROUP_OPENER = rf"{LOOK_AROUND}|\(\?(?:>|<\w++>|[ismd-]*+:)|\((?!\?)"
QUANTIFIER = r"(?:[?*+]|\{[0-9,]++\})[?+]?"
QUANTIFIED_ATOM = rf"({LITERAL}|{ZERO_WIDTH}|{ESCAPE}|{CHAR_CLASS}|{GROUP_OPENER}|[^\\\[({{?*+])({QUANTIFIER})?"
# Leading letters and digits that are not made optional by a quantifier or alternation.
LITERAL_PREFIX = r"(?s)\A(?!.*\|)(?:[\p{L}\p{N}](?![?*{\\]))*+"


def _full_match(atom: Column, pattern: str) -> Column:
    return atom.rlike(rf"\A(?:{pattern})\z")


def _singleton_outline(outline: Column | str) -> Column:
    return F.array(F.lit(outline))


def _concat_outlines(left: Column, right: Column) -> Column:
    """Return the outlines for the concatenation of two subexpressions."""
    limit = F.greatest(F.size(left), F.size(right), F.lit(MAX_COMBINATIONS))
    suffixes = F.when(F.size(left) * F.size(right) <= limit, right).otherwise(
        _singleton_outline(WILDCARD)
    )
    combinations = F.transform(
        left,
        lambda prefix: F.transform(suffixes, lambda suffix: F.concat(prefix, suffix)),
    )
    return F.array_distinct(F.flatten(combinations))


def _apply_quantifier(outlines: Column, quantifier: Column) -> Column:
    """Apply a quantifier to the outlines of a subexpression.

    A subexpression that occurs at least once has the same prefix and suffix as a single occurrence.
    """
    prefixes = F.transform(outlines, lambda outline: F.concat(outline, F.lit(WILDCARD)))
    suffixes = F.transform(
        outlines, lambda outline: F.substring_index(outline, WILDCARD, -1)
    )
    return (
        F.when(quantifier == "", outlines)
        .when(quantifier.startswith("?"), F.array_append(outlines, ""))
        .when(quantifier.rlike(r"\A(?:\*|\{0)"), _singleton_outline(WILDCARD))
        .otherwise(_concat_outlines(prefixes, suffixes))
    )


def _make_group(closed: Column, current: Column, consumes_input: Column) -> Column:
    """Build an open group's stack frame from its ``closed`` and ``current`` branch outlines."""
    fields = (
        closed.alias("closed"),
        current.alias("current"),
        consumes_input.alias("takes_text"),
    )
    return F.array(F.struct(*fields))


def _make_empty_group(consumes_input: Column) -> Column:
    return _make_group(
        F.array().cast("ARRAY<STRING>"), _singleton_outline(""), consumes_input
    )


def _merge_alternatives(group: Column) -> Column:
    return F.array_union(group["closed"], group["current"])


def _consume_atom(groups: Column, step: Column) -> Column:
    """Update the stack of open groups (innermost first) with the next atom and its quantifier."""
    atom = step["atom"]
    innermost = groups[0]
    outer = slice_from(groups, 2)
    unescaped = F.regexp_replace(atom, r"\\[QE]?", "")
    literal = F.translate(unescaped, string.ascii_uppercase, string.ascii_lowercase)
    atom_outlines = (
        F.when((atom == ")") & innermost["takes_text"], _merge_alternatives(innermost))
        .when((atom == ")") | _full_match(atom, ZERO_WIDTH), _singleton_outline(""))
        .otherwise(
            _singleton_outline(
                F.when(_full_match(atom, LITERAL), literal).otherwise(WILDCARD)
            )
        )
    )

    def append_atom(stack: Column) -> Column:
        group = F.get(stack, 0)
        quantified = let(
            atom_outlines, lambda x: _apply_quantifier(x, step["quantifier"])
        )
        current = let(
            quantified, lambda suffixes: _concat_outlines(group["current"], suffixes)
        )
        return F.concat(
            _make_group(group.closed, current, group.takes_text), slice_from(stack, 2)
        )

    next_alternative = _make_group(
        _merge_alternatives(innermost), _singleton_outline(""), innermost["takes_text"]
    )
    return (
        F.when(
            _full_match(atom, GROUP_OPENER),
            F.concat(_make_empty_group(~_full_match(atom, LOOK_AROUND)), groups),
        )
        .when(atom == "|", F.concat(next_alternative, outer))
        .otherwise(let(F.when(atom == ")", outer).otherwise(groups), append_atom))
    )


def extract_outlines(regex: Column) -> Column:
    """Extract the outlines of a valid Java regular expression that must match a whole term.

    Falls back to the literal prefix if the regex uses comments, Unicode case folding or
    unsupported quoting.
    """

    def build_token(atom: Column, quantifier: Column) -> Column:
        return F.struct(atom.alias("atom"), quantifier.alias("quantifier"))

    def finalize(groups: Column) -> Column:
        outlines = _merge_alternatives(groups[0])
        return F.array_distinct(
            F.transform(
                outlines, lambda outline: F.regexp_replace(outline, r"\*+", WILDCARD)
            )
        )

    atoms, quantifiers = (
        F.regexp_extract_all(regex, F.lit(QUANTIFIED_ATOM), group) for group in (1, 2)
    )
    parsed = F.aggregate(
        F.zip_with(atoms, quantifiers, build_token),
        _make_empty_group(F.lit(True)),
        _consume_atom,
        finalize,
    )
    prefix_fallback = _singleton_outline(
        F.concat(F.regexp_extract(regex, LITERAL_PREFIX, 0), F.lit(WILDCARD))
    )
    return F.when(F.regexp_replace(regex, QUANTIFIED_ATOM, "") == "", parsed).otherwise(
        prefix_fallback
    )


def split_literal_runs(outline: Column | str) -> Column:
    """Split an outline into its literal runs. The first and last may be empty."""
    return F.split(outline, r"\*")


def marked(text: Column | str) -> Column:
    """Wrap a term or outline in ``^`` and ``$`` boundary markers, which never occur in terms."""
    return F.concat(F.lit("^"), text, F.lit("$"))


def trigrams(text: Column | str) -> Column:
    """Return the distinct trigrams of a ``marked`` term or outline, skipping any with wildcards."""
    return F.array_distinct(
        F.regexp_extract_all(marked(text), F.lit(r"(?=([^*\p{Cs}]{3}))"), 1)
    )
