"""Plain Python reference implementation of template expansion, using recursive descent."""

import re
import sys
from dataclasses import dataclass

# Templates that call each other twice grow exponentially; pages over this limit stay unexpanded.
MAX_INSERTED_CHARS = 50_000_000

VERBATIM_PATTERN = r"<!--.*?(?:-->|\Z)|<nowiki>.*?(?:</nowiki>|\Z)"
TOKEN_PATTERN = re.compile(
    VERBATIM_PATTERN + r"|\{\{\{(?!\{)|\{\{|\[\[|\}\}|\]\]|\|", re.S
)
CLOSING_DELIMITERS = {"{{{": "}}}", "{{": "}}", "[[": "]]"}
NAMED_ARGUMENT_PATTERN = re.compile(r"([^={\[<]*)=(.*)", re.S)


def _parse_arguments(parts: list[str]) -> dict[str, str]:
    named = {
        m[1].strip(): m[2].strip()
        for m in map(NAMED_ARGUMENT_PATTERN.fullmatch, parts)
        if m
    }
    positional = (part for part in parts if not NAMED_ARGUMENT_PATTERN.fullmatch(part))
    return {str(position): part for position, part in enumerate(positional, 1)} | named


@dataclass
class _TemplateExpander:
    templates: dict[str, dict]
    calls: int = 0
    inserted: int = 0
    outcome: str = "complete"

    def of_text(
        self, text: str, arguments: dict[str, str], call_stack: tuple[str, ...]
    ) -> str:
        """Expand innermost brackets first, tracking each open bracket's pipe-separated parts."""
        bracket_stack, position = [("", [[]])], 0
        while token := TOKEN_PATTERN.search(text, position):
            opener, parts = bracket_stack[-1]
            parts[-1].append(text[position : token.start()])
            position = token.end()
            if token[0] in CLOSING_DELIMITERS:
                bracket_stack.append((token[0], [[]]))
            elif token[0] == "|":
                parts.append([])
            elif opener and text.startswith(CLOSING_DELIMITERS[opener], token.start()):
                position = token.start() + len(opener)
                bracket_stack.pop()
                inner_parts = ["".join(part) for part in parts]
                bracket_stack[-1][1][-1].append(
                    self._of_bracket(opener, inner_parts, arguments, call_stack)
                )
            else:
                parts[-1].append(token[0])
        unclosed = (
            opener + "|".join(map("".join, parts)) for opener, parts in bracket_stack
        )
        return "".join(unclosed) + text[position:]

    def _of_bracket(
        self,
        opener: str,
        parts: list[str],
        arguments: dict[str, str],
        call_stack: tuple[str, ...],
    ) -> str:
        result = None
        if opener == "{{{":
            result = arguments.get(
                parts[0].strip(), parts[1] if len(parts) > 1 else None
            )
        elif opener == "{{":
            result = self._of_call(parts[0], parts[1:], call_stack)
        self.inserted += len(result or "") + len(opener)
        if self.inserted > MAX_INSERTED_CHARS:
            raise OverflowError
        return (
            opener + "|".join(parts) + CLOSING_DELIMITERS[opener]
            if result is None
            else result
        )

    def _of_call(
        self, raw_name: str, parts: list[str], call_stack: tuple[str, ...]
    ) -> str | None:
        name = " ".join(raw_name.replace("_", " ").split())
        if name.lower().startswith("formatnum:"):
            return name.partition(":")[2]
        if name.startswith("#") and self.outcome == "complete":
            self.outcome = "unevaluated"
        name = name[:1].upper() + name[1:]
        if name not in self.templates:
            return None
        if name in call_stack:
            self.outcome = "loop"
            return None
        self.calls += 1
        template = self.templates[name]
        call_stack = (*call_stack, name)
        if target := template["redirect"]:
            expanded = self._of_call(target, parts, call_stack)
            return (
                "{{" + "|".join([target, *parts]) + "}}"
                if expanded is None
                else expanded
            )
        return self.of_text(template["body"], _parse_arguments(parts), call_stack)


def expand_template_calls(
    text: str, templates: list[dict] | None
) -> tuple[str, int, str]:
    """Return the expanded text, the number of calls replaced, and the outcome.

    The outcome is ``complete``, or the reason calls remain: a ``loop``, an ``unevaluated`` parser
    function such as ``#if``, or a result that would be ``too_large``. Nesting depth is unlimited.
    """
    expander = _TemplateExpander(
        {template["name"]: template for template in templates or ()}
    )
    # Each template is on the call stack at most once and uses three Python stack frames.
    sys.setrecursionlimit(
        max(sys.getrecursionlimit(), 1000 + 3 * len(expander.templates))
    )
    try:
        expanded = expander.of_text(text, {}, ())
    except OverflowError:
        return text, 0, "too_large"
    return expanded, expander.calls, expander.outcome
