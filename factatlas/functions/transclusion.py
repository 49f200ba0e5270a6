"""Column expressions that expand template calls, one nesting level at a time.

Text is first *marked*: the braces and pipes of balanced calls and parameters are replaced with
control characters, which are illegal in XML and so cannot occur in a dump. Any braces and pipes
that a later expansion concatenates are then treated as literal text. A call that comes from a
template body is prefixed with its *callers*, the chain of templates that led to it, so cycles can
be detected from the call alone.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from factatlas.functions.columns import (
    slice_from,
    let,
    replace_matches,
    splice_replacements,
)

CALL_OPEN, CALL_BAR, CALL_CLOSE = CALL_MARKS = "\x01\x02\x03"
PARAMETER_OPEN, PARAMETER_BAR, PARAMETER_CLOSE = PARAMETER_MARKS = "\x04\x05\x06"
CALLER_END = "\x07"
# During marking, brackets and pipes that are not template delimiters are temporarily masked.
SYNTAX, HIDDEN = "{}[]|", "\x0e\x0f\x10\x11\x12"
RESERVED = f"[{CALL_MARKS}{PARAMETER_MARKS}{CALLER_END}{HIDDEN}]"

VERBATIM = r"(?s)<!--.*?(?:-->|\z)|<nowiki>.*?(?:</nowiki>|\z)"
BRACKETS = {r"\{\{\{(?!\{)": r"\}\}\}", r"\{\{(?!\{)": r"\}\}", r"\[\[": r"\]\]"}
INNERMOST_BRACKET = "|".join(
    rf"{opener}(?:[^{{}}\[\]]++|(?!\{{\{{|\[\[|{closer}).)*+{closer}"
    for opener, closer in BRACKETS.items()
)
INNERMOST_CALL = f"{CALL_OPEN}([^{CALL_OPEN}{CALL_CLOSE}]*+){CALL_CLOSE}"
INNERMOST_PARAMETER = (
    f"{PARAMETER_OPEN}[^{PARAMETER_OPEN}{PARAMETER_CLOSE}]*+{PARAMETER_CLOSE}"
)
PARAMETER_NAME = f"{PARAMETER_OPEN}([^{PARAMETER_MARKS}]*+)"
NAMED_ARGUMENT = r"\A[^={\[<]*+="


def _rewrite_nested_brackets(
    text: Column,
    open_pattern: str,
    innermost_pattern: str,
    rewrite: Callable[[Column], Column],
) -> Column:
    """Rewrite innermost brackets until none remain, in at most one pass per opening bracket."""

    def make_state(current: Column) -> Column:
        return F.struct(
            current.alias("text"), current.rlike(innermost_pattern).alias("goes_on")
        )

    def step(acc: Column, _: Column) -> Column:
        rewritten = let(
            replace_matches(acc["text"], innermost_pattern, rewrite), make_state
        )
        return F.when(acc["goes_on"], rewritten).otherwise(acc)

    def rewrite_all(source: Column) -> Column:
        return F.aggregate(
            F.regexp_extract_all(source, F.lit(open_pattern), 0),
            make_state(source),
            step,
        )

    return let(text, rewrite_all)["text"]


def _mask_syntax(text: Column) -> Column:
    return F.translate(text, SYNTAX, HIDDEN)


def _strip_brackets(span: Column, width: int) -> Column:
    return F.substring(span, width + 1, F.length(span) - 2 * width)


def _trim_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(string.whitespace))


def marked(text: Column) -> Column:
    """Mark template calls and parameters, except those inside comments and ``<nowiki>``."""

    def mark_span(span: Column) -> Column:
        def replace_delimiters(markers: str, width: int) -> Column:
            opener, separator, closer = map(F.lit, markers)
            return F.concat(
                opener,
                F.replace(_strip_brackets(span, width), F.lit("|"), separator),
                closer,
            )

        return (
            F.when(span.startswith("{{{"), replace_delimiters(PARAMETER_MARKS, 3))
            .when(span.startswith("{{"), replace_delimiters(CALL_MARKS, 2))
            .otherwise(_mask_syntax(span))
        )

    sanitized = F.regexp_replace(text, RESERVED, "")
    masked = let(
        sanitized, lambda source: replace_matches(source, VERBATIM, _mask_syntax)
    )
    marked_text = _rewrite_nested_brackets(
        masked, r"\{\{|\[\[", INNERMOST_BRACKET, mark_span
    )
    return F.translate(marked_text, HIDDEN, SYNTAX)


def has_calls(text: str) -> Column:
    """Return whether marked text contains an unexpanded call."""
    return F.col(text).rlike(INNERMOST_CALL)


def extract_innermost_calls(text: str) -> Column:
    """Extract the content of every call in marked text that contains no nested call."""
    return F.regexp_extract_all(text, F.lit(INNERMOST_CALL), 1)


def replace_innermost_calls(text: str, replacements: str) -> Column:
    """Replace the innermost calls in marked text with the elements of an array, in order."""
    return splice_replacements(text, INNERMOST_CALL, replacements)


def defer_call(content: Column) -> Column:
    """Restore the markers around a result of ``extract_innermost_calls`` for a later pass."""
    return F.concat(F.lit(CALL_OPEN), content, F.lit(CALL_CLOSE))


def parse_call(content: Column) -> Column:
    """Parse a call into ``callers``, raw name (``written``), remainder (``rest``) and arguments.

    Arguments are stored in the parallel arrays ``keys`` and ``values``, where the first entry for
    a key takes precedence. Positional arguments are numbered from 1 and keep their whitespace.
    """
    head = F.substring_index(content, CALL_BAR, 1)
    names = F.split(head, CALLER_END)
    arguments = slice_from(F.split(content, CALL_BAR), 2)
    named_args = F.reverse(F.filter(arguments, lambda arg: arg.rlike(NAMED_ARGUMENT)))
    positional_args = F.filter(arguments, lambda arg: ~arg.rlike(NAMED_ARGUMENT))

    def get_named_parts(index: int) -> Column:
        return F.transform(
            named_args, lambda arg: _trim_whitespace(F.split(arg, "=", 2)[index])
        )

    return F.struct(
        F.slice(names, 1, F.size(names) - 1).alias("callers"),
        F.element_at(names, -1).alias("written"),
        F.substr(content, F.length(head) + 1).alias("rest"),
        F.concat(
            get_named_parts(0),
            F.transform(positional_args, lambda _, i: (i + 1).cast("string")),
        ).alias("keys"),
        F.concat(get_named_parts(1), positional_args).alias("values"),
    )


def _get_argument(call: Column, name: Column) -> Column:
    return F.get(
        call["values"],
        F.array_position(call["keys"], _trim_whitespace(name)).cast("int") - 1,
    )


def _substitute_parameters(
    text: Column, get_value: Callable[[Column], Column]
) -> Column:
    """Replace each parameter in marked text with its value, else its default, else literal text."""

    def substitute(parameter: Column) -> Column:
        parts = F.split(_strip_brackets(parameter, 1), PARAMETER_BAR)
        placeholder = F.concat(F.lit("{{{"), parts[0], F.lit("}}}"))
        return F.coalesce(get_value(parts[0]), F.get(parts, 1), placeholder)

    return _rewrite_nested_brackets(
        text, PARAMETER_OPEN, INNERMOST_PARAMETER, substitute
    )


def apply_parameter_defaults(text: Column) -> Column:
    """Resolve the parameters in marked text as if no arguments were passed."""
    return _substitute_parameters(text, lambda _: F.lit(None))


def _nested_call_prefix(call: Column, name: Column) -> Column:
    """Build the opening marker and caller chain for calls in the body of template ``name``."""
    return F.concat(
        F.lit(CALL_OPEN), F.concat_ws(CALLER_END, call["callers"], name, F.lit(""))
    )


def inserted(body: Column, call: Column, name: Column) -> Column:
    """Expand the marked body of template ``name`` with the arguments of a parsed call."""
    body_with_callers = F.replace(
        body, F.lit(CALL_OPEN), _nested_call_prefix(call, name)
    )
    return _substitute_parameters(
        body_with_callers, lambda parameter: _get_argument(call, parameter)
    )


def estimate_expanded_size(body: Column, call: Column) -> Column:
    """Estimate the length of the result of ``inserted`` without building the string."""
    return F.aggregate(
        F.regexp_extract_all(body, F.lit(PARAMETER_NAME), 1),
        F.length(body).cast("long"),
        lambda size, parameter: size
        + F.coalesce(F.length(_get_argument(call, parameter)), F.lit(0)),
    )


def redirect_call(call: Column, name: Column, target: Column) -> Column:
    """Rewrite a parsed call to the redirect ``name`` as a marked call to its ``target``."""
    return F.concat(
        _nested_call_prefix(call, name), target, call["rest"], F.lit(CALL_CLOSE)
    )


def render_call_verbatim(call: Column) -> Column:
    """Render a parsed call as literal text, so that later passes do not expand it."""
    arguments = F.replace(call["rest"], F.lit(CALL_BAR), F.lit("|"))
    return F.concat(F.lit("{{"), call["written"], arguments, F.lit("}}"))
