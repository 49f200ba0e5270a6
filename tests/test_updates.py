"""Tests for incremental updates to saved records and indexes, and for fact history."""

import pytest

from factatlas.operators import revisions
from factatlas.operators.documents import country_documents
from factatlas.operators.indexing import build_index
from factatlas.plans import updates
from factatlas.schemas import RECORDS_SCHEMA, REVISIONS_SCHEMA
from factatlas.sources.index_files import read_index
from tests.support.build import make_df, infobox, timestamp_at_minute, make_revision
from tests.support.compare import assert_rows_equal, assert_index_equal

INITIAL_RECORDS = [
    {"page_id": page_id, "title": title, "capital": capital}
    for page_id, title, capital in [
        (1, "Deleted", "First"),
        (2, "Deleted", "Heir"),
        (3, "Moves", "Mover"),
        (4, "Displaced", "Loser"),
        (5, "Edited", "Before"),
        (6, "Untouched", "Same Same"),
        (7, "Blanked", "Gone"),
    ]
]
CHANGES = [
    make_revision(10, 1, 5, "Deleted", infobox(capital="First"), "delete"),
    make_revision(11, 3, 5, "Displaced", infobox(capital="Mover"), "move"),
    make_revision(13, 5, 5, "Edited", infobox(capital="After Same")),
    make_revision(12, 5, 5, "Edited", infobox(capital="Same second")),
    make_revision(14, 7, 5, "Blanked", "no infobox"),
    make_revision(15, 8, 5, "Created", infobox(capital="New"), "create"),
]
STALE_REVISIONS = [
    make_revision(90, 1, 4, "Deleted", infobox(capital="Ghost")),
    make_revision(91, 5, 4, "Edited", None, "delete"),
]
EXPECTED_RECORDS = [
    (2, "Deleted", None, "Heir"),
    (3, "Displaced", 11, "Mover"),
    (4, "Displaced", None, "Loser"),
    (5, "Edited", 13, "After Same"),
    (6, "Untouched", None, "Same Same"),
    (8, "Created", 15, "New"),
]


@pytest.mark.usefixtures("either_plans")
def test_merge_matches_full_rebuild_and_ignores_duplicate_and_stale_revisions(
    spark, tmp_path
):
    path = str(tmp_path)
    updates.save_records(
        make_df(spark, INITIAL_RECORDS, RECORDS_SCHEMA), path, with_index=True
    )
    updates.merge_revisions(make_df(spark, CHANGES, REVISIONS_SCHEMA), path)
    updates.merge_revisions(
        make_df(spark, CHANGES[3:] + STALE_REVISIONS, REVISIONS_SCHEMA), path
    )

    records_df = updates.read_current_records(spark, path)
    index = read_index(spark, path)
    assert_rows_equal(
        records_df.select("page_id", "title", "revision_id", "capital"),
        EXPECTED_RECORDS,
    )
    assert_rows_equal(index.docs.select("doc_id"), zip([2, 3, 5, 6, 8]))
    assert_index_equal(index, build_index(country_documents(records_df)))


def test_diff_reports_added_removed_and_changed_fields(spark):
    diff_df = revisions.diff_records(
        make_df(spark, INITIAL_RECORDS, RECORDS_SCHEMA),
        make_df(spark, CHANGES[1:] + STALE_REVISIONS[1:], REVISIONS_SCHEMA),
    )
    assert_rows_equal(
        diff_df,
        [
            (3, "title", "changed", "Moves", "Displaced"),
            (5, "capital", "changed", "Before", "After Same"),
            (7, "title", "removed", "Blanked", None),
            (7, "capital", "removed", "Gone", None),
            (8, "title", "added", None, "Created"),
            (8, "capital", "added", None, "New"),
        ],
    )


@pytest.mark.usefixtures("either_plans")
def test_recurring_value_starts_new_validity_period(spark):
    capitals = ["A", "A", "A", "A", "B", "", "A", "A", None, "A"]
    texts = [
        None if capital is None else infobox(capital=capital) for capital in capitals
    ]
    history = [
        make_revision(100 - minute, 1, minute, "Land", text)
        for minute, text in enumerate(texts)
    ]
    assert_rows_equal(
        revisions.compute_fact_periods(make_df(spark, history * 2, REVISIONS_SCHEMA)),
        [
            (1, "capital", 100, "A", timestamp_at_minute(0), timestamp_at_minute(4), 4),
            (1, "capital", 96, "B", timestamp_at_minute(4), timestamp_at_minute(5), 1),
            (1, "capital", 94, "A", timestamp_at_minute(6), timestamp_at_minute(8), 2),
            (1, "capital", 91, "A", timestamp_at_minute(9), None, 1),
        ],
    )
