"""Grouping records by title, and reading and writing record files."""

import math

import pytest
from pyspark.errors import PySparkException

from factatlas.limits import LINE_RECORDS
from factatlas.operators.records import first_per_title, group_by_title
from factatlas.plans.extraction import import_lines
from factatlas.queries.records import import_record_lines
from factatlas.schemas import FACTS, RECORDS_SCHEMA
from factatlas.session import overridden
from factatlas.sources import record_files
from factatlas.sources.index_files import read_index
from tests.support.awkward import write_edge_case_tables
from tests.support.build import make_df
from tests.support.compare import assert_rows_equal
from tests.support.record_lines import read_lines

EDGE_CASE_RECORDS = [
    (
        2,
        "Alder",
        'a "b"\n\\',
        "",
        0.1 + 0.2,
        math.inf,
        math.nan,
        "Žluť 😀",
        ["x", None, ""],
    ),
    (1, "Alder", None, None, None, None, None, None, None),
    (1, "Alder", None, None, None, None, None, None, None),
    (3, "ALDER", "", None, 1e300, -0.5, 0.0, None, []),
]


def test_deduplication_keeps_first_record_including_nulls(spark):
    deduplicated_df = first_per_title(make_df(spark, EDGE_CASE_RECORDS, RECORDS_SCHEMA))
    assert_rows_equal(deduplicated_df, [EDGE_CASE_RECORDS[1], EDGE_CASE_RECORDS[3]])


@pytest.mark.parametrize("file_format", record_files.FORMATS)
def test_records_round_trip(spark, tmp_path, file_format):
    path = str(tmp_path / "records")
    numbered_df = group_by_title(make_df(spark, EDGE_CASE_RECORDS, RECORDS_SCHEMA))
    record_files.write_records(numbered_df, path, file_format)
    entries_df = record_files.read_title_entries(spark, path, file_format)
    assert_rows_equal(
        entries_df.select("title", "record_count"), [("Alder", 3), ("ALDER", 1)]
    )
    records_df = record_files.read_records(spark, path, file_format)
    assert_rows_equal(records_df.select("page_id", "title", *FACTS), EDGE_CASE_RECORDS)


def test_rejects_unknown_format(spark, tmp_path):
    with pytest.raises(ValueError, match="Unknown record format"):
        record_files.read_records(spark, str(tmp_path), "csv")


def test_oversized_json_line_raises_instead_of_splitting(spark, tmp_path):
    numbered_df = group_by_title(make_df(spark, EDGE_CASE_RECORDS, RECORDS_SCHEMA))
    with overridden(spark, {LINE_RECORDS.setting: 2}):
        record_files.write_records(numbered_df, str(tmp_path / "parquet"))
        with pytest.raises(PySparkException, match="Alder has 3 records"):
            record_files.write_records(numbered_df, str(tmp_path / "json"), "json")


@pytest.fixture
def older_files(tmp_path):
    """Files of an older job. The log line and the corrupt bytes are made up for the tests."""
    line = b"(u'Tr\\xe9vul', [{'capital': 'Port Sial', 'population': 1e3}, {'capital': 'Old'}])\n"
    contents = {
        "part-00000": line + b"INFO finished\n\n(u'Bare', [{}])\r\n",
        "part-00001": b"('\xff', [{}])\n" + line,
        "old-part-00000": line,
        "_SUCCESS": b"",
    }
    (tmp_path / "lines").mkdir()
    for name, content in contents.items():
        (tmp_path / "lines" / name).write_bytes(content)
    return str(tmp_path / "lines")


def test_imported_and_rejected_lines_include_source_location(
    spark, older_files, tmp_path
):
    lines_df = record_files.read_record_lines(spark, older_files)
    records_df, quarantine_df = import_lines(lines_df, str(tmp_path / "out"))
    assert_rows_equal(
        records_df.select(
            "file_name", "line_no", "record_no", "title", "capital", "population"
        ),
        [
            ("part-00000", 1, 1, "Trévul", "Port Sial", 1000.0),
            ("part-00000", 1, 2, "Trévul", "Old", None),
            ("part-00000", 4, 1, "Bare", None, None),
            ("part-00001", 2, 1, "Trévul", "Port Sial", 1000.0),
            ("part-00001", 2, 2, "Trévul", "Old", None),
        ],
    )
    assert_rows_equal(
        quarantine_df.select("file_name", "line_no", "raw_line"),
        [
            ("part-00000", 2, "INFO finished"),
            ("part-00000", 3, ""),
            ("part-00001", 1, "('\N{REPLACEMENT CHARACTER}', [{}])"),
        ],
    )


def test_record_line_import_matches_python_reference(spark, data_dir, tmp_path):
    for tables_dir in (data_dir / "sf0.1", write_edge_case_tables(tmp_path)):
        expected = []
        for line in read_lines(tables_dir):
            for record_no, facts in enumerate(line.records, 1):
                *scalar_facts, languages = facts.values()
                languages_str = None if languages is None else "; ".join(languages)
                expected.append(
                    (
                        line.line_id,
                        record_no,
                        "ok",
                        line.title,
                        *scalar_facts,
                        languages_str,
                    )
                )
            if not line.records:
                expected.append(
                    (line.line_id, 0, "rejected", None, *[None] * len(FACTS))
                )
        assert_rows_equal(import_record_lines(spark, str(tables_dir)), expected)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    (tmp_path / "part-0").write_text("".join(f"line {n}\n" for n in range(1, 501)))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        lines_df = record_files.read_record_lines(spark, str(tmp_path))
        rejected_df = record_files.get_rejected_lines(
            record_files.parse_record_lines(lines_df)
        )
    assert_rows_equal(
        rejected_df.select("line_no", "raw_line"),
        [(n, f"line {n}") for n in range(1, 501)],
    )
