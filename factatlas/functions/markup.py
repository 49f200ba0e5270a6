"""Column expressions for parsing entities, tags, links and template calls in wiki markup."""

import re
from html.entities import name2codepoint
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from factatlas.functions.columns import lookup_value

# The 252 named entities of HTML 4, plus apos.
NAMED_ENTITIES = {name: chr(code) for name, code in name2codepoint.items()} | {
    "apos": "'"
}


class Span(NamedTuple):
    """Regex patterns for a markup construct that requires a closing delimiter.

    Attributes:
        opening: Matches the opening delimiter.
        rest: Matches the remainder of the span. May have one capture group for text to preserve.
        unclosed: If ``rest`` fails, matches the region in which no later opening can match either.
    """

    opening: str
    rest: str
    unclosed: str


# Stripped in this order: comments, self-closing refs, refs with content, single-line tags.
TAGS = (
    Span("<!--", ".*?-->", unclosed=".*"),
    Span(r"<ref\b", "[^>]*/>", unclosed="[^>]*"),
    Span(r"<ref\b", "[^>]*>.*?</ref>", unclosed=".*"),
    Span("<", r"[^>\n]*>", unclosed=r"[^>\n]*"),
)
# A wiki link. Stripping it preserves the target.
LINK = Span(r"\[\[", r"([^\]|]*)(?:\|[^\]]*)?\]\]", unclosed=r"[^\]]*")

LINK_TARGET = r"\[\[([^\[\]|#]*+)[^\[\]]*+\]\]"
LINK_TEXT = r"\[\[([^\[\]]*+)\]\]"
TEMPLATE_NAME = r"\{\{([^{}|]*+)(?=\||\}\})"


def _decode_numeric_entity(segment: Column) -> Column:
    decimal = F.regexp_extract(segment, r"^#0*([0-9]{1,7});", 1)
    hexadecimal = F.regexp_extract(segment, r"^#[xX]0*([0-9a-fA-F]{1,6});", 1)
    code_point = F.coalesce(F.conv(hexadecimal, 16, 10), decimal).try_cast("int")
    # Prepend a byte order mark so the decoder does not strip a U+FEFF entity as the BOM.
    utf32 = F.unhex(F.format_string("0000FEFF%08X", code_point))
    is_valid = code_point.between(1, 0xD7FF) | code_point.between(0xE000, 0x10FFFF)
    return F.when(is_valid, F.decode(utf32, "UTF-32"))


def _decode_entity(segment: Column) -> Column:
    """Decode the entity in the text following an ampersand, or return null if there is none."""
    named_char = lookup_value(NAMED_ENTITIES, F.regexp_extract(segment, r"^(\w++);", 1))
    return F.when(
        F.startswith(segment, F.lit("#")), _decode_numeric_entity(segment)
    ).otherwise(named_char)


def decoded(text: Column | str) -> Column:
    """Decode named and numeric entities in a single pass, so ``&amp;lt;`` becomes ``&lt;``."""

    def decode_segment(segment: Column, index: Column) -> Column:
        suffix = F.get(F.split(segment, ";", 2), 1)
        replaced = F.concat(_decode_entity(segment), suffix)
        unchanged = F.concat(F.lit("&"), segment)
        return F.when(index == 0, segment).otherwise(F.coalesce(replaced, unchanged))

    return F.array_join(F.transform(F.split(text, "&"), decode_segment), "")


def entity_count(text: Column | str) -> Column:
    """Count the entities that ``decoded`` replaces."""
    entities = F.filter(
        F.split(text, "&"),
        lambda segment, index: (index > 0) & F.isnotnull(_decode_entity(segment)),
    )
    return F.size(entities).cast("long")


def strip_spans(text: Column | str, span: Span) -> Column:
    """Remove all matches of ``span`` from left to right, preserving any captured text.

    Unclosed regions are also matched and written back unchanged. Rescanning them from every
    opening delimiter would take quadratic time, which means minutes for one vandalized page.
    """
    unclosed = f"(?<=({span.opening}))({span.unclosed})"
    pattern = f"(?s){span.opening}(?:{span.rest}|{unclosed})"
    replacement = "".join(f"${i + 1}" for i in range(re.compile(pattern).groups))
    return F.regexp_replace(text, pattern, replacement)


def without_tags(text: Column | str) -> Column:
    """Strip comments, footnotes and tags, and replace non-breaking spaces with regular spaces."""
    result = F.replace(text, F.lit("\N{NO-BREAK SPACE}"), F.lit(" "))
    for tag in TAGS:
        result = strip_spans(result, tag)
    return result


def preprocess_text(text: Column | str) -> Column:
    """Decode entities, then strip tags, to prepare text for extraction and full-text indexing."""
    return without_tags(decoded(text))


def page_name(name: Column) -> Column:
    """Normalize a link target or template name to page title format."""
    normalized = F.trim(F.regexp_replace(name, r"[_\s]+", " "))
    return F.overlay(normalized, F.upper(F.substring(normalized, 1, 1)), 1, 1)


def extract_link_targets(text: Column | str) -> Column:
    """Extract the raw targets of all innermost links, without section anchors or labels."""
    return F.regexp_extract_all(text, F.lit(LINK_TARGET), 1)


def extract_labelled_links(text: Column | str) -> Column:
    """Extract all innermost links as structs of ``target`` title and display ``label``."""

    def parse_link(link: Column) -> Column:
        target = page_name(F.regexp_extract(link, r"\A[^|#]*+", 0))
        label = F.coalesce(F.get(F.split(link, r"\|", 2), 1), target)
        return F.struct(target.alias("target"), label.alias("label"))

    return F.transform(F.regexp_extract_all(text, F.lit(LINK_TEXT), 1), parse_link)


def extract_template_names(text: Column | str) -> Column:
    """Extract the raw names of all template calls, including nested ones."""
    return F.regexp_extract_all(text, F.lit(TEMPLATE_NAME), 1)
