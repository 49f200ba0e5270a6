"""Builders for small test inputs defined inline."""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def _to_arrow_table(rows: Iterable[tuple | dict], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[tuple | dict], schema: str
) -> DataFrame:
    """Create a DataFrame from rows, filling missing columns with null."""
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def write_parquet(path: Path, rows: Iterable[tuple | dict], schema: str) -> None:
    """Write rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def timestamp_at_minute(minutes: float) -> datetime:
    """Return the UTC timestamp at the given offset in minutes from the start of 2024."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def infobox(kind: str = "country", **parameters: object) -> str:
    """Build infobox markup with one parameter per line."""
    lines = "".join(f"| {name} = {value}\n" for name, value in parameters.items())
    return f"{{{{Infobox {kind}\n{lines}}}}}\n"


def make_page_xml(page_id: object, title: str, text: str) -> str:
    """Build a page element for an XML dump."""
    revision_xml = (
        f'<revision><text xml:space="preserve">{escape(text)}</text></revision>'
    )
    return f"  <page><title>{escape(title)}</title><id>{page_id}</id>{revision_xml}</page>\n"


def write_dump(path: Path, elements: Iterable[str]) -> str:
    """Write a dump file containing the given page elements and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(f"<mediawiki>\n{''.join(elements)}</mediawiki>\n", encoding="utf-8")
    return str(path)


def make_revision(
    revision_id: int,
    page_id: int,
    at: float,
    title: str,
    text: str | None,
    kind: str = "edit",
) -> dict:
    """Build a revision feed row, edited at minute ``at``."""
    return {
        "revision_id": revision_id,
        "page_id": page_id,
        "title": title,
        "ns": 0,
        "change_kind": kind,
        "edited_at": timestamp_at_minute(at),
        "received_at": timestamp_at_minute(at + 1),
        "wikitext": text,
    }


def make_request(
    request_id: int,
    line: str | None,
    at: float = 0,
    delay: float = 0,
    session: int | None = 1,
) -> dict:
    """Build a request feed row, submitted at minute ``at`` and received ``delay`` minutes later."""
    return {
        "request_id": request_id,
        "session_id": session,
        "requested_at": timestamp_at_minute(at),
        "received_at": timestamp_at_minute(at + delay),
        "input_line": line,
    }
