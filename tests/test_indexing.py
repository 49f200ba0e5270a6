"""Tests for document rendering, tokenization, postings and persisted indexes."""

import math
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from factatlas.limits import BUCKET_BYTES
from factatlas.operators import documents, index_reports, indexing
from factatlas.operators.index import FieldStats
from factatlas.schemas import RECORDS_SCHEMA
from factatlas.search import batch, single
from factatlas.session import overridden
from factatlas.sources.index_files import read_index, write_index
from tests.support import brute_force
from tests.support.build import make_df
from tests.support.compare import assert_rows_equal, get_physical_plan, collect_rows

DOCS_SCHEMA = "doc_id BIGINT, content STRING"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = [f"{rng.choice('abcdeé')}{n}" for n in range(60)]
    random_texts = {
        n: " ".join(rng.choices(words, k=rng.randrange(30))) for n in range(80)
    }
    return random_texts | {80: None, 81: "?!", 82: "a1 " * 20_000 + "last"}


def test_facts_are_rendered_as_searchable_text(spark):
    records = [
        (
            1,
            "Alder",
            "",
            "Port Mira",
            1000.0,
            49035.5,
            2.03243e11,
            "Euro",
            ["A x", None, "B x"],
        ),
        (2, "Birch", None, None, math.nan, -math.inf, 0.12345678, None, []),
        (3, "Cedar"),
        (4, "Dogwood", None, None, -1e-9, 4199968.48 * 1000),
    ]
    docs = documents.to_documents(make_df(spark, records, RECORDS_SCHEMA))
    assert collect_rows(docs, "population", "area", "languages", "content") == [
        (
            "1000",
            "49035.5",
            "A x B x",
            "Port Mira 1000 49035.5 203243000000 Euro A x B x",
        ),
        (None, None, "", "0.123457"),
        (None, None, None, ""),
        ("0", "4199968480", None, "0 4199968480"),
    ]


def test_tokens_keep_inner_dots_apostrophes_and_accents(spark):
    docs = make_df(
        spark,
        [(1, "Washington, D.C. N'Djamena Port-au-Prince Bogotá 49035.5")],
        DOCS_SCHEMA,
    )
    tokens = indexing.tokenize(documents.to_fields(docs, ["content"]))
    terms = [
        "washington",
        "d.c",
        "n'djamena",
        "port",
        "au",
        "prince",
        "bogotá",
        "49035.5",
    ]
    assert collect_rows(tokens, "pos", "term") == list(enumerate(terms))


def test_postings_include_every_token_of_every_document(spark, texts):
    expected = [
        ("content", term, doc_id, words.count(term), len(words), positions)
        for doc_id, words in brute_force.ReferenceField(texts).words.items()
        for term in set(words)
        for positions in [[i for i, word in enumerate(words) if word == term]]
    ]
    assert_rows_equal(
        indexing.build_document_postings(
            make_df(spark, texts.items(), DOCS_SCHEMA), ["content"]
        ),
        expected,
    )


def test_large_document_uses_linear_memory(spark):
    large_doc = make_df(
        spark, [(1, " ".join(f"w{n}" for n in range(200_000)))], DOCS_SCHEMA
    )
    assert indexing.build_document_postings(large_doc, ["content"]).count() == 200_000
    assert (
        collect_rows(index_reports.build_field_report(large_doc, ["content"]))[0][3:]
        == (200_000,) * 5
    )
    partial_index = indexing.build_partial_index(large_doc, ["content"], ["w7"])
    assert partial_index.field_stats == {"content": FieldStats(1, 200_000)}


def test_index_stats_exclude_documents_without_tokens(spark):
    docs = make_df(
        spark,
        [(1, "a b a", None), (2, "", None), (3, "b", "!")],
        f"{DOCS_SCHEMA}, other STRING",
    )
    index = indexing.build_index(docs, ["content", "other"])
    assert index.field_stats == {"content": FieldStats(2, 4), "other": FieldStats(0, 0)}
    assert_rows_equal(
        index.term_stats, [("content", "a", 1, 2), ("content", "b", 2, 2)]
    )


def test_search_prunes_partitions_by_term(spark, texts, tmp_path):
    with overridden(spark, {BUCKET_BYTES.setting: 1000}):
        write_index(
            make_df(spark, texts.items(), DOCS_SCHEMA), str(tmp_path), ["content"]
        )
    index = read_index(spark, str(tmp_path))
    reference = brute_force.ReferenceField(texts)
    assert index.buckets > 4
    accented_term = min(
        term for term in reference.df if term.startswith("é") and len(term) == 3
    )
    hits = single.search_terms(index, accented_term)
    assert f"EqualTo(term,{accented_term})" in get_physical_plan(hits)

    for file in Path(tmp_path, "data").glob("*/bucket=*/*.parquet"):
        terms = pq.ParquetFile(file).read()["term"].to_pylist()
        is_keyed_by_term = not file.parents[1].name.startswith("trigrams")
        assert terms == sorted(terms) or not is_keyed_by_term
        if accented_term not in terms or not is_keyed_by_term:
            # Corrupt the file so that the search fails if it reads it.
            file.write_bytes(b"?" * file.stat().st_size)
    assert_rows_equal(hits, reference.term(accented_term).items())
    prefix_hits = single.search_wildcard(index, "content", f"{accented_term}*")
    assert_rows_equal(prefix_hits, reference.pattern(accented_term).items())
    queries = make_df(spark, [(1, accented_term)], "query_id INT, query STRING")
    assert batch.keyword_hits(index, queries).count() == reference.df[accented_term]
