"""Row-level parsing of infobox parameters and record literals."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from factatlas.functions import literals
from factatlas.functions.brackets import extract_infobox_entries
from factatlas.functions.literals import read_literal
from factatlas.schemas import FACTS
from factatlas.sources.record_files import parse_record_lines
from tests.support.build import make_df
from tests.support.compare import collect_rows

deterministic_settings = settings(max_examples=500, derandomize=True, deadline=None)


def split_infobox_at(text, start):
    """Split the infobox at offset ``start`` on top-level pipes; return None if it is unclosed."""
    depth, segments, pos = 1, [""], start + 2
    while pos < len(text):
        depth_delta = {"{{": 1, "[[": 1, "}}": -1, "]]": -1}.get(text[pos : pos + 2], 0)
        token = text[pos : pos + 2] if depth_delta else text[pos]
        depth, pos = depth + depth_delta, pos + len(token)
        if depth == 0:
            return segments
        if token == "|" and depth == 1:
            segments.append("")
        else:
            segments[-1] += token
    return None


def reference_parse_infoboxes(text):
    rows = []
    for infobox_no, match in enumerate(re.finditer(r"(?ia)\{\{\s*infobox", text), 1):
        name, *params = split_infobox_at(text, match.start()) or [""]
        infobox_type = name.lower().replace("_", " ").strip()
        for param_no, param in enumerate(
            (param for param in params if "=" in param), 1
        ):
            rows.append(
                (
                    infobox_no,
                    param_no,
                    infobox_type,
                    *map(str.strip, param.split("=", 1)),
                )
            )
    return rows


MARKUP_FRAGMENTS = [
    "{{Infobox a",
    "{{ infobox_B|k=v",
    "{{",
    "}}",
    "}}",
    "[[",
    "]]",
    " x\n",
    *"{}|=",
]


def test_single_pass_infobox_parser_matches_reference(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(MARKUP_FRAGMENTS, k=rng.randint(0, 25)))
        for _ in range(5000)
    ]
    parsed_df = make_df(spark, zip(texts), "text STRING").select(
        "text", extract_infobox_entries("text")
    )
    for text, entries in collect_rows(parsed_df):
        assert [
            tuple(entry.values()) for entry in entries
        ] == reference_parse_infoboxes(text)


def test_regular_lines_parse_in_jvm_and_all_lines_match_python_parser(spark):
    rng = random.Random(2)

    def generate_text():
        fragments = [*"aué€'\\x\n$}", "None", '"name": 0', "😀"]
        return "".join(rng.choices(fragments, k=rng.randrange(3)))

    def generate_line():
        values = [
            None,
            0,
            -12,
            1e22,
            0.1 + 0.2,
            generate_text(),
            generate_text(),
            [generate_text()],
            [],
        ]
        facts = [
            {key: rng.choice(values) for key in rng.sample(FACTS, n)} for n in (2, 1, 0)
        ]
        literal = f"(u{generate_text()!a}, {facts[: rng.randrange(4)]!a})"
        # Deliberately truncate or reformat some lines.
        return rng.choice(
            [literal] * 6 + [literal[:-3], literal[1:-1], f" {literal} # note"]
        )

    def get_expected_entry(raw_line):
        return read_literal(raw_line) or {"title": None, "records": None}

    rows = [("part-0", generate_line()) for _ in range(3000)]
    lines_df = make_df(spark, rows, "file_name STRING, raw_line STRING")
    jvm_parsed_df = lines_df.withColumn(
        "entry", literals.parse_regular_literal(F.col("raw_line"))
    )
    regular_rows = collect_rows(jvm_parsed_df.dropna(), "raw_line", "entry")
    assert len(regular_rows) > 500
    assert all(
        entry == get_expected_entry(raw_line) for raw_line, entry in regular_rows
    )
    parsed_df = parse_record_lines(lines_df.withColumn("written", F.col("raw_line")))
    for raw_line, entry in collect_rows(
        parsed_df.select("written", F.struct("title", "records"))
    ):
        assert entry == get_expected_entry(raw_line)


@deterministic_settings
@given(
    st.text(),
    st.text(),
    st.floats(allow_nan=False, allow_infinity=False),
    st.lists(st.text()),
)
def test_literal_round_trip(title, capital, area, languages):
    facts = {"capital": capital, "area": area, "languages": languages}
    entry = read_literal(f"(u{title!a}, [{facts!a}])")
    assert entry["title"] == title
    assert {fact: entry["records"][0][fact] for fact in facts} == facts


def test_parses_mismatched_types_as_null_and_long_integers_as_numbers():
    line = "('12L', [{'name': 5, 'gdp': '7', 'area': 3L, 'population': True, 'languages': 'x'}])"
    entry = read_literal(line)
    assert entry["title"] == "12L"
    assert {fact: value for fact, value in entry["records"][0].items() if value} == {
        "area": 3.0
    }


# Synthetic, deliberately malformed lines.
@pytest.mark.parametrize(
    "line",
    [
        None,
        "",
        "INFO done",
        "('A', [])",
        "('A', [{}",
        "['A', [{}]]",
        "(1, [{}])",
        "('A', [{}, 2])",
    ],
)
def test_malformed_lines_return_none(line):
    assert read_literal(line) is None


def test_parser_never_executes_input(tmp_path):
    marker_file = tmp_path / "trace"
    assert read_literal(f"(open({str(marker_file)!r}, 'w').name, [{{}}])") is None
    assert read_literal("(" * 100_000) is None
    assert not marker_file.exists()
