"""Tests that results are unchanged when tasks fail partway through and are retried."""

import random
from functools import partial

import pytest

from factatlas.llm.exact_dedup import find_exact_duplicates
from factatlas.llm.near_dedup import find_near_duplicates
from factatlas.llm.substring_dedup import remove_repeats
from factatlas.session import overridden
from tests.llm.corpus import documents, generate_text
from tests.support.compare import assert_rows_equal
from tests.support.failures import inject_task_failures


@pytest.mark.parametrize(
    "operator",
    [
        find_exact_duplicates,
        find_near_duplicates,
        partial(remove_repeats, min_words=13),
    ],
    ids=["exact", "near", "passages"],
)
def test_task_retries_do_not_change_results(spark, operator):
    rng = random.Random(1)
    base_texts = [generate_text(rng, 40) for _ in range(3)]
    docs = documents(
        spark,
        [(n, f"{base_texts[n % 3]} {generate_text(rng, n % 2)}") for n in range(600)],
    )
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 20}):
        assert_rows_equal(operator(inject_task_failures(docs)), operator(docs))
