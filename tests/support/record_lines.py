"""Plain Python reference parser for legacy record lines."""

import ast
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq

from factatlas.schemas import FACTS, NUMERIC_FACTS, TEXT_FACTS


class RecordLine(NamedTuple):
    """A parsed line of a data file. Malformed lines have no records."""

    line_id: int
    file_name: str
    title: str | None
    records: list[dict]


def _coerce_fact_value(fact: str, value: object) -> object:
    if fact in NUMERIC_FACTS:
        return float(value) if isinstance(value, int | float) else None
    return value if isinstance(value, str if fact in TEXT_FACTS else list) else None


def read_lines(tables_dir: Path) -> list[RecordLine]:
    """Parse a directory's ``record_lines`` table, keeping only lines from ``part-*`` files."""
    lines = []
    for row in pq.read_table(tables_dir / "record_lines.parquet").to_pylist():
        try:
            title, raw_records = ast.literal_eval(row["raw_line"])
        except (SyntaxError, ValueError, TypeError):
            title, raw_records = None, []
        records = [
            {fact: _coerce_fact_value(fact, record.get(fact)) for fact in FACTS}
            for record in raw_records
        ]
        if row["file_name"].startswith("part-"):
            lines.append(RecordLine(row["line_id"], row["file_name"], title, records))
    return lines
