"""Parse infobox parameters whose values contain arbitrarily nested templates and links.

The text is split into *segments* that each start with a delimiter: an opening bracket, a closing
bracket or a pipe. A running sum gives each delimiter's nesting depth. Sorting by depth makes the
delimiters of a bracket pair contiguous (opener, its own pipes, closer), and the text between two
consecutive ones is a parameter.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from factatlas.functions.columns import slice_from, let, running_sums

INFOBOX_START = r"(?i)\{\{\s*infobox"

# An odd number of opening braces leaves one extra brace between the last pair and the name.
INFOBOX_DELIMITER = r"\{\{\{?(?=\s*+(?i:infobox))"
DELIMITER = rf"{INFOBOX_DELIMITER}|\{{\{{|\[\[|\}}\}}|\]\]|\|"
# A link or template with no nested brackets leaves the depth unchanged, so treat it as plain text.
NON_NESTED_BRACKET = (
    rf"(?!{INFOBOX_DELIMITER})(?:\[\[|\{{\{{)[^{{}}\[\]]*+(?:\]\]|\}}\}})"
)
DELIMITED_SEGMENT = (
    rf"(?s)(?:{DELIMITER})(?:[^{{}}\[\]|]++|{NON_NESTED_BRACKET}|(?!{DELIMITER}).)*+"
)


def _depth_delta(piece: Column) -> Column:
    first_char = F.left(piece, F.lit(1))
    return F.when(first_char == "|", 0).when(first_char.isin("{", "["), 1).otherwise(-1)


def _sort_delimiters_by_depth(segments: Column) -> Column:
    """Return sorted structs of depth (``level``), index (``at``) and depth delta (``step``).

    A closing delimiter gets the depth of the bracket it closes.
    """

    def build_delimiter(depth: Column, index: Column) -> Column:
        delta = _depth_delta(segments[index])
        level = depth + (delta < 0).cast("int")
        return F.struct(level.alias("level"), index.alias("at"), delta.alias("step"))

    return F.sort_array(
        F.transform(running_sums(F.transform(segments, _depth_delta)), build_delimiter)
    )


def _get_infobox_delimiters(segments: Column, delimiters: Column) -> Column:
    """Return the top-level delimiters of each infobox, in document order."""

    def is_boundary(i: Column) -> Column:
        current = F.get(delimiters, i)
        previous = F.get(delimiters, i - 1)
        is_same_group = (current["step"] <= 0) & (current["level"] == previous["level"])
        return ~F.coalesce(is_same_group, F.lit(False))

    def group_by_bracket(boundaries: Column) -> Column:
        def build_group(stop: Column, i: Column) -> Column:
            group = F.slice(delimiters, boundaries[i] + 1, stop - boundaries[i])
            return F.struct(
                group["at"].alias("cuts"),
                (delimiters[stop - 1]["step"] < 0).alias("ends"),
            )

        return F.transform(slice_from(boundaries, 2), build_group)

    groups = let(
        F.filter(F.sequence(F.lit(0), F.size(delimiters)), is_boundary),
        group_by_bracket,
    )
    infoboxes = F.filter(
        groups,
        lambda group: segments[group["cuts"][0]].rlike(rf"\A{INFOBOX_DELIMITER}"),
    )
    return F.sort_array(infoboxes)


def _trim_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(string.whitespace))


def _parse_entries(segments: Column, infobox: Column, infobox_index: Column) -> Column:
    offsets = infobox["cuts"]

    def join_segments(stop: Column, i: Column) -> Column:
        return F.array_join(F.slice(segments, offsets[i] + 1, stop - offsets[i]), "")

    def parse_named_params(parts: Column, infobox_type: Column) -> Column:
        def build_entry(part: Column, param_index: Column) -> Column:
            equals_pos = F.instr(part, "=")
            return F.struct(
                (infobox_index + 1).alias("infobox_no"),
                (param_index + 1).alias("param_no"),
                infobox_type.alias("infobox_type"),
                _trim_whitespace(F.substring(part, 2, equals_pos - 2)).alias("param"),
                _trim_whitespace(F.substr(part, equals_pos + 1)).alias("raw_value"),
            )

        return F.transform(
            F.filter(slice_from(parts, 2), lambda part: part.contains("=")), build_entry
        )

    def parse_parts(parts: Column) -> Column:
        name = F.translate(F.lower(F.ltrim(parts[0], F.lit("{"))), "_", " ")
        return let(
            _trim_whitespace(name),
            lambda infobox_type: parse_named_params(parts, infobox_type),
        )

    return F.when(
        infobox["ends"],
        let(F.transform(slice_from(offsets, 2), join_segments), parse_parts),
    )


def extract_infobox_entries(text: Column | str) -> Column:
    """Return an array with one struct per named parameter of every closed infobox in the text."""

    def parse_segments(segments: Column) -> Column:
        infoboxes = let(
            _sort_delimiters_by_depth(segments),
            lambda delims: _get_infobox_delimiters(segments, delims),
        )
        entries_per_infobox = F.transform(
            infoboxes, lambda infobox, i: _parse_entries(segments, infobox, i)
        )
        return F.flatten(F.array_compact(entries_per_infobox))

    return let(F.regexp_extract_all(text, F.lit(DELIMITED_SEGMENT), 0), parse_segments)
