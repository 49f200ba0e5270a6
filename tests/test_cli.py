"""End-to-end CLI tests, from input files to printed output."""

import io
import json

import pytest

from factatlas.cli import main
from factatlas.schemas import REQUESTS_SCHEMA, REVISIONS_SCHEMA, TABLE_SCHEMAS
from tests.support.build import (
    infobox,
    make_page_xml,
    make_request,
    make_revision,
    write_dump,
    write_parquet,
)
from tests.support.compare import collect_rows, collect_column


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a CLI command and return its output. ``@`` expands to the test data directory."""
    pages = [
        make_page_xml(
            1, "Alder", infobox(capital="[[Port Mira]]", currency="[[Euro]]")
        ),
        make_page_xml(2, "Birch", infobox(currency="Euro")),
        make_page_xml(3, "Tar", infobox("river", mouth="Mira Bay")),
    ]
    write_dump(tmp_path / "dump" / "pages.xml", pages)
    revision = make_revision(7, 2, 0, "Birch", infobox(capital="Sial", currency="Peso"))
    write_parquet(tmp_path / "revisions" / "1.parquet", [revision], REVISIONS_SCHEMA)
    write_parquet(
        tmp_path / "requests" / "1.parquet",
        [make_request(1, "-cap euro")],
        REQUESTS_SCHEMA,
    )
    write_parquet(
        tmp_path / "searches.parquet", [(5, "peso")], TABLE_SCHEMAS["saved_searches"]
    )

    def run_command(*args, status=0):
        assert main([arg.replace("@", f"{tmp_path}/") for arg in args]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


def test_extract_index_and_search(run, spark, tmp_path):
    run("extract", "@dump", "@out", "--format", "json")
    assert "already exists" in run("extract", "@dump", "@out", status=1)
    run("index-records", "@out/records", "@index", "--format", "json")
    output = run("search", "@index", "-cap euro")
    assert output.splitlines() == ["Hits: 2, with an answer: 1", "2\tAlder\tPort Mira"]
    assert run("search", "@index", "-cap euro", "--hits", "1") == "No answer.\n"
    assert "unknown flag" in run("search", "@index", "-name euro", status=1)

    run("answer", "@index", "@requests", "@answered")
    answers = spark.read.parquet(str(tmp_path / "answered" / "answers"))
    assert collect_column(answers, "answer") == ["Port Mira"]
    run("follow-replies", "@requests", "@index", "@replies")
    assert "Port Mira" in run("show", "@replies", "replies")


def test_ask_dump_answers_query_and_builds_reusable_index(run, monkeypatch):
    assert "Alder\tEuro" in run("ask-dump", "@dump", "@work", "-curr mira")
    monkeypatch.setattr("sys.stdin", io.StringIO("-cap\n-cap port\n-exit\n-cap euro\n"))
    assert run("search-lines", "@work/index").splitlines() == [
        "Cannot answer '-cap': no query.",
        "Hits: 1, with an answer: 1",
        "1\tAlder\tPort Mira",
    ]


def test_articles_are_indexed_and_searched(run):
    run("index-articles", "@dump", "@index")
    lines = run("search-articles", "@index", "Mira bay").splitlines()
    assert [line.split("\t")[:2] for line in lines] == [["1", "Tar"], ["2", "Alder"]]


def test_loads_profile_from_file(run, spark, tmp_path):
    profile = {"marker": "Infobox river", "text_facts": {"mouth": "mouth"}}
    (tmp_path / "river.json").write_text(json.dumps(profile))
    assert "1" in run("extract-in-steps", "@dump", "@store", "--profile", "@river.json")
    run("show", "@store", "records", "--save", "@saved")
    saved = spark.read.parquet(str(tmp_path / "saved"))
    assert collect_rows(saved, "title", "mouth") == [("Tar", "Mira Bay")]


def test_tracked_records_are_merged_and_compacted(run):
    assert "Nothing has been published" in run("compact", "@store", status=1)
    assert "No records" in run("merge", "@revisions", "@store", status=1)
    assert "does not exist" in run("track", "@nothing", "@store", status=1)
    run("track", "@dump", "@store")
    run("merge", "@revisions", "@store")
    assert len(run("compact", "@store").split()) == 4
    assert "Sial" in run("show", "@store", "records")


@pytest.mark.parametrize(
    ("command", "table", "shown"),
    [
        (["follow-dumps", "@dump"], "titles", "Alder"),
        (["follow-records", "@revisions"], "records", "Sial"),
        (["follow-text-index", "@revisions"], "term_stats", "peso"),
        (["follow-alerts", "@revisions", "@searches.parquet"], "alerts", "2024-01-01"),
        (["follow-traffic", "@requests"], "hours", "capital"),
        (["follow-visits", "@requests"], "visits", "2024-01-01"),
    ],
    ids=lambda value: value[0] if isinstance(value, list) else "",
)
def test_streaming_job_populates_output_table(run, command, table, shown):
    run(*command, "@store")
    assert shown in run("show", "@store", table)


def test_loads_pages_and_legacy_record_files(run, spark, tmp_path):
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "part-00000").write_text("(u'Cedar', [{'capital': 'Tar'}])\n")
    run("load-dump", "@dump", "@pages")
    run("import-lines", "@lines", "@imported")
    run("index-lines", "@lines", "@index")
    assert spark.read.parquet(str(tmp_path / "pages")).count() == 3
    assert spark.read.parquet(str(tmp_path / "imported" / "records")).count() == 1
    assert "Cedar\tCedar" in run("search", "@index", " tar")


def test_named_queries_are_listed_and_run(run, data_dir):
    tables_dir = str(data_dir / "sf0.001")
    assert "fact_coverage_report" in run("queries")
    assert "population_census" in run("query", "fact_coverage_report", tables_dir)
    assert "no query" in run("query", "nothing", tables_dir, status=1)
