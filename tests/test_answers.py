"""Tests for request parsing, query syntax and user-facing answers."""

import pytest
from factatlas.schemas import REQUESTS_SCHEMA
from factatlas.search.answers import answer_line
from factatlas.search.requests import parse_requests, project_answer
from factatlas.sources.index_files import read_index
from tests.support.build import make_df, make_request
from tests.support.compare import collect_rows

COUNTRIES = [
    {"page_id": 1, "title": "Alder", "capital": "Port Mira", "currency": "Euro"},
    {"page_id": 2, "title": "Birch", "currency": "Euro"},
    {
        "page_id": 3,
        "title": "Cedar",
        "capital": "Tar",
        "currency": "Euro",
        "population": 1000.0,
    },
    {"page_id": 4, "title": "Dogwood", "capital": "Sial", "currency": "Peso"},
]


def make_requests_df(spark, *lines):
    return make_df(
        spark,
        [make_request(n, line) for n, line in enumerate(lines)] * 2,
        REQUESTS_SCHEMA,
    )


def test_parse_requests_splits_flag_and_query(spark):
    cases = {
        "-cap  port mira ": ("port mira", "capital", "ok", True),
        " euro": ("euro", "country_name", "ok", True),
        "-all tar-on-sea and": ("tar-on-sea and", "content", "ok", True),
        "-pop a AND b": ("a AND b", "population", "ok", False),
        "-gdp a -b": ("a -b", "gdp", "ok", False),
        "-lang a*": ("a*", "languages", "ok", False),
        "-curr ": (None, "currency", "no_query", False),
        "-CAP euro": ("euro", None, "unknown_flag", False),
        "-exit": (None, None, "exit", False),
        "": (None, None, "empty", False),
        None: (None, None, "empty", False),
    }
    parsed_df = parse_requests(make_df(spark, zip(cases), "input_line STRING"))
    assert collect_rows(parsed_df, "query", "answer_field", "status", "plain") == list(
        cases.values()
    )
