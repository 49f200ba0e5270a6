"""Tests for XML dump parsing and the record extraction jobs.

The malformed pages used here are synthetic.
"""

import bz2
import gzip
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from factatlas.operators.dump_checks import dump_file_report
from factatlas.plans import extraction
from factatlas.profiles import SETTLEMENT
from factatlas.schemas import TABLE_SCHEMAS
from factatlas.session import overridden
from factatlas.skew.windows import SLICE_COL, OrderedGroups
from factatlas.sources import dumps, record_files
from factatlas.sources.page_xml import parse_pages
from factatlas.sources.store import Store
from tests.support.build import make_df, infobox, make_page_xml, write_dump
from tests.support.compare import assert_rows_equal, collect_rows, collect_column
from tests.support.odd_dumps import EDGE_CASE_DUMPS, expected_pages

TRUNCATED_PAGE = "  <page><title>Cut</title><id>90</id><revision><text>{{Infobox coun\n"
INVALID_ID_PAGE = make_page_xml("p7", "No id", infobox())


def parsed(spark, *elements):
    return parse_pages(make_df(spark, [(xml,) for xml in elements], "raw_xml STRING"))


def test_page_fields_are_cast_and_unescaped_once(spark):
    xml = """
      <page>
        <title>1984</title><ns>14</ns><id>7</id><redirect title="A &amp; B"/><extra><a/></extra>
        <revision>
          <id>70</id><timestamp>2023-05-06T07:08:09Z</timestamp>
          <contributor><id>5</id></contributor>
          <text bytes="9" xml:space="preserve"> x &amp;nbsp; &lt;b&gt;\n</text>
        </revision>
      </page>
    """
    edited_at = datetime(2023, 5, 6, 7, 8, 9, tzinfo=UTC)
    assert collect_rows(parsed(spark, xml)) == [
        ("valid", 7, "1984", 14, "A & B", 70, edited_at, " x &nbsp; <b>\n", None)
    ]


@pytest.mark.parametrize(
    "children",
    [
        "",
        '<title/><ns></ns><redirect title=""/><revision><text bytes="0"/></revision>',
        "<title> \n</title><ns>main</ns><redirect/><revision><text>\n </text></revision>",
        "<ns>3000000000</ns><revision><id>1.5</id><timestamp>today</timestamp></revision>",
        "<revision/>",
    ],
)
def test_missing_blank_and_invalid_values_are_null(spark, children):
    assert collect_rows(parsed(spark, f"<page><id>1</id>{children}</page>")) == [
        ("valid", 1, *[None] * 7)
    ]


def test_page_with_multiple_revisions_uses_last_revision(spark):
    revisions = "".join(
        f"<revision><id>{n}</id><text>v{n}</text></revision>" for n in (1, 2)
    )
    page = parsed(spark, f"<page><id>1</id>{revisions}</page>")
    assert collect_rows(page, "revision_id", "wikitext") == [(2, "v2")]


def test_timestamps_are_independent_of_session_time_zone(spark):
    timestamps = [
        "2023-05-06T07:00:00",
        "2023-05-06T09:00:00+02:00",
        "2023-05-06T07:00:00.000Z",
    ]
    template = "<page><id>1</id><revision><timestamp>{}</timestamp></revision></page>"
    with overridden(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        actual = collect_column(
            parsed(spark, *map(template.format, timestamps)), "edited_at"
        )
    assert actual == [datetime(2023, 5, 6, 7, tzinfo=UTC)] * 3


def test_invalid_pages_get_error_status_and_keep_raw_xml(spark):
    status_by_xml = {
        TRUNCATED_PAGE: "malformed",
        "<page><id>1</id><ns>0</n></page>": "malformed",
        "<page><id>1</id><note>this & that</note></page>": "malformed",
        "<page><id>1</id><title>&nbsp;</title></page>": "malformed",
        "<page><id>1</id>": "malformed",
        INVALID_ID_PAGE: "bad_id",
        "<page></page>": "bad_id",
        "<page><revision><id>1</id></revision></page>": "bad_id",
        "<page><id>9223372036854775808</id></page>": "bad_id",
    }
    assert collect_rows(parsed(spark, *status_by_xml), "raw_xml", "status") == list(
        status_by_xml.items()
    )


def test_malformed_pages_do_not_affect_valid_pages(spark, tmp_path):
    elements = [
        make_page_xml(1, "A", "a"),
        TRUNCATED_PAGE,
        TRUNCATED_PAGE,
        make_page_xml(2, "B", "b"),
        TRUNCATED_PAGE,
    ]
    pages = dumps.read_pages(spark, write_dump(tmp_path / "a b+c%.xml", elements))
    assert_rows_equal(
        pages.select("page_id", "wikitext").dropna(), [(1, "a"), (2, "b")]
    )
    quarantined = collect_rows(dumps.damaged_pages(pages), "file_name", "status")
    assert quarantined == [("a b+c%.xml", "malformed")] * 3


def test_large_file_is_split_across_tasks(spark, tmp_path):
    expected = [(n, f"é{n} " * (n % 50 + 1)) for n in range(400)]
    dump = write_dump(
        tmp_path / "large.xml", (make_page_xml(n, "T", text) for n, text in expected)
    )
    partition_id = F.spark_partition_id()
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": 5000}):
        pages = dumps.read_pages(
            spark, dump, lambda df: df.withColumn("task", partition_id)
        )
    assert len(set(collect_column(pages, "task"))) > 10
    assert_rows_equal(pages.select("page_id", "wikitext"), expected)


@pytest.mark.parametrize("block_bytes", [1 << 20, 64])
def test_edge_case_dumps_parse_identically_for_any_block_size(
    spark, tmp_path, block_bytes
):
    for name, (xml, _) in EDGE_CASE_DUMPS.items():
        (tmp_path / name).write_text(xml)
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        pages = dumps.read_pages(spark, str(tmp_path))
    assert_rows_equal(
        pages.select("file_name", "status", "page_id", "wikitext"), expected_pages()
    )


@pytest.mark.usefixtures("either_plans")
@pytest.mark.parametrize("size", [5, 90])
def test_parses_fragments_split_at_arbitrary_offsets(spark, size):
    rows = [
        (name, offset, xml[offset : offset + size])
        for name, (xml, _) in EDGE_CASE_DUMPS.items()
        for offset in range(0, len(xml), size)
    ]
    pages = dumps.parse_fragments(
        make_df(spark, rows * 2, TABLE_SCHEMAS["dump_fragments"])
    )
    assert_rows_equal(
        pages.select("file_name", "status", "page_id", "wikitext"), expected_pages()
    )


def make_cdata_page(page_id, text):
    return f"<page><id>{page_id}</id><revision><text><![CDATA[{text}]]></text></revision></page>"


def read_with_concurrent_overwrite(spark, path, file_to_corrupt):
    """Read pages, overwriting `file_to_corrupt` as soon as the first pass completes."""
    first_pass = dumps._parsed_chunks

    def parse_then_corrupt(*args):
        chunks = first_pass(*args)
        # Corrupt the file so that a second read fails or returns incorrect pages.
        file_to_corrupt.write_bytes(b"?" * file_to_corrupt.stat().st_size)
        return chunks

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dumps, "_parsed_chunks", parse_then_corrupt)
        partition_id = F.spark_partition_id()
        return dumps.read_pages(
            spark, str(path), lambda df: df.withColumn("task", partition_id)
        )


@pytest.mark.usefixtures("large_data_plans")
def test_cdata_pages_are_reassembled_in_parallel_without_rereading_file(
    spark, tmp_path
):
    repeat_counts = {n: n % 3 for n in range(600)} | {7: 150}
    expected = [
        (n, f"<page>a</page> {n} <page>" * count + "b")
        for n, count in repeat_counts.items()
    ]
    file = Path(
        write_dump(
            tmp_path / "large.xml", (make_cdata_page(*page) for page in expected)
        )
    )
    small_partition_settings = {
        "spark.sql.files.maxPartitionBytes": 5000,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, small_partition_settings):
        pages = read_with_concurrent_overwrite(spark, file, file)
    assert_rows_equal(pages.select("page_id", "wikitext"), expected)
    assert len(set(collect_column(pages.where(F.col("wikitext") != "b"), "task"))) > 4


@pytest.mark.usefixtures("large_data_plans")
def test_tag_matching_splits_single_file_into_slices(spark, tmp_path, monkeypatch):
    slice_counts, slice_groups = [], OrderedGroups.of

    def count_slices(df, group, order):
        groups = slice_groups(df, group, order)
        slice_counts.append(groups.sliced_rows.select(SLICE_COL).distinct().count())
        return groups

    monkeypatch.setattr(OrderedGroups, "of", count_slices)
    # The long CDATA section and the deeply nested page both span many slices.
    expected = [(n, "<page>" * (200 if n == 20 else 1)) for n in range(40)]
    nested_page = f"<page><id>99</id><x>{'<page>' * 60}{'</page>' * 60}</x></page>"
    file = write_dump(
        tmp_path / "large.xml",
        [*(make_cdata_page(*page) for page in expected), nested_page],
    )
    pages = dumps.read_pages(spark, file).select("page_id", "wikitext")
    assert_rows_equal(pages, [*expected, (99, None)])
    assert len(slice_counts) == 5 and min(slice_counts) > 4


def test_small_compressed_file_is_not_treated_as_truncated(spark, tmp_path):
    (tmp_path / "dump.xml.gz").write_bytes(gzip.compress(b"<page><id>1</id></page>"))
    assert collect_rows(
        dumps.read_pages(spark, str(tmp_path)), "status", "page_id"
    ) == [("valid", 1)]


def test_only_files_with_consecutive_valid_pages_in_cdata_are_reread(spark, tmp_path):
    expected = [(1, "<page><id>8</id></page>\n" * 3), (2, "<page>")]
    write_dump(tmp_path / "twice.xml", [make_cdata_page(*expected[0])])
    single_pass_file = tmp_path / "once.xml.gz"
    single_pass_file.write_bytes(
        gzip.compress(f"<mediawiki>{make_cdata_page(*expected[1])}".encode())
    )
    assert_rows_equal(
        read_with_concurrent_overwrite(spark, tmp_path, single_pass_file).select(
            "page_id", "wikitext"
        ),
        expected,
    )


def test_reads_bz2_compressed_dump(spark, tmp_path):
    xml_path = Path(
        write_dump(
            tmp_path / "dump.xml",
            [make_page_xml(1, "A", "a"), make_page_xml(2, "B", "b")],
        )
    )
    bz2_path = tmp_path / "dump.xml.bz2"
    bz2_path.write_bytes(bz2.compress(xml_path.read_bytes()))
    assert collect_column(dumps.read_pages(spark, str(bz2_path)), "title") == ["A", "B"]


@pytest.fixture
def dump(tmp_path):
    files = {
        "1.xml": [
            make_page_xml(5, "Alder", infobox(capital="Old Mira")),
            TRUNCATED_PAGE,
        ],
        "2 [b].xml": [
            make_page_xml(2, "Alder", infobox(capital="Mira", languages="")),
            INVALID_ID_PAGE,
        ],
        "3.xml": [],
        "4.xml": [
            make_page_xml(3, "Birch", infobox()),
            make_page_xml(4, "History of Birch", infobox()),
            make_page_xml(6, "Mira", infobox("settlement", population_total=9)),
            make_page_xml(7, "Blank", ""),
        ],
    }
    for name, elements in files.items():
        write_dump(tmp_path / "dump" / name, elements)
    return str(tmp_path / "dump")


def test_load_dump_quarantines_invalid_pages(spark, dump, tmp_path):
    loaded = extraction.load_dump(spark, dump, str(tmp_path / "pages"))
    assert_rows_equal(
        loaded.groupBy("status").count(),
        [("valid", 6), ("malformed", 1), ("bad_id", 1)],
    )
    quarantine = spark.read.parquet(str(tmp_path / "pages" / "status=bad_id"))
    xml = INVALID_ID_PAGE.lstrip()
    assert collect_rows(quarantine, "file_name", "raw_xml") == [
        ("2 [b].xml", f"{xml}</mediawiki>\n")
    ]


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_records_are_saved_by_title_and_never_overwritten(
    spark, dump, tmp_path, file_format
):
    output = str(tmp_path / "out")
    records = extraction.extract_dump(spark, dump, output, file_format)
    with pytest.raises(FileExistsError):
        extraction.extract_dump(spark, dump, output, file_format)
    assert_rows_equal(
        records.select("title", "record_no", "record_count", "page_id", "capital"),
        [
            ("Alder", 1, 2, 2, "Mira"),
            ("Alder", 2, 2, 5, "Old Mira"),
            ("Birch", 1, 1, 3, None),
        ],
    )
    assert spark.read.parquet(f"{output}/quarantine").count() == 2


def test_failed_extraction_leaves_no_output_and_can_be_retried(
    spark, dump, tmp_path, monkeypatch
):
    output = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(record_files, "write_records", lambda *args: 1 / 0)
        extraction.extract_dump(spark, dump, str(output))
    assert list(output.glob("[!_]*")) == []
    assert extraction.extract_dump(spark, dump, str(output)).count() == 3


def test_extracts_dump_with_non_default_profile(spark, dump, tmp_path):
    records = extraction.extract_dump(
        spark, dump, str(tmp_path / "out"), profile=SETTLEMENT
    )
    assert collect_rows(records, "title", "population") == [("Mira", 9)]


def test_extraction_resumes_after_stop_or_crash(spark, dump, tmp_path, monkeypatch):
    path = str(tmp_path / "store")
    assert extraction.read_ledger(spark, path).isEmpty()
    assert (
        extraction.extract_in_steps(spark, dump, path, files_per_step=1, max_steps=1)
        == 1
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Store, "publish", lambda store: 1 / 0)
        extraction.extract_in_steps(spark, dump, path)
    assert collect_column(Store(spark, path).read("records"), "page_id") == [5]

    assert extraction.extract_in_steps(spark, dump, path, files_per_step=2) == 3
    version = Store(spark, path).version
    assert extraction.extract_in_steps(spark, dump, path) == 0
    assert Store(spark, path).version == version
    assert sorted(collect_column(Store(spark, path).read("records"), "page_id")) == [
        2,
        3,
        5,
    ]
    assert_rows_equal(
        extraction.read_ledger(spark, path),
        [
            ("1.xml", 2, 1, 0, 0, 0, 1, 1),
            ("2 [b].xml", 2, 1, 0, 0, 0, 1, 2),
            ("3.xml", 0, 0, 0, 0, 0, 0, 0),
            ("4.xml", 4, 0, 1, 1, 1, 1, 0),
        ],
    )


def test_file_report_detects_missing_fragments_and_duplicate_ids(spark):
    first, second, third = (make_page_xml(n, "T", "text") for n in (1, 2, 3))
    fragments_by_file = {
        "sound": {0: "<mediawiki>", 1: first, 2: second, 3: "</mediawiki>"},
        "torn": {
            1: second,
            2: None,
            3: TRUNCATED_PAGE,
            5: third,
            6: third,
            7: "</mediawiki>",
        },
        "void": {0: None},
    }
    rows = [
        (name, seq, xml)
        for name, fragments in fragments_by_file.items()
        for seq, xml in fragments.items()
    ]
    assert_rows_equal(
        dump_file_report(make_df(spark, rows * 2, TABLE_SCHEMAS["dump_fragments"])),
        [
            ("sound", 0, True, True, 2, 0, 1, 1, 2, True),
            ("torn", 3, False, True, 3, 1, 3, 2, 3, False),
            ("void", 1, False, False, 0, 0, 0, None, None, False),
        ],
    )
