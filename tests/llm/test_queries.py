"""Tests for the corpus queries on sample tables, against SQL, libraries and held-out labels."""

import hashlib
import math
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from factatlas.llm import queries, queries_sql
from factatlas.llm.tables import CORPUS_TABLES
from factatlas.llm.token_counts import ByteLevelBpe
from tests.llm import naive
from tests.llm.corpus import read_sample_rows
from tests.support.build import write_parquet
from tests.support.compare import assert_rows_equal, collect_rows

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def tables(data_dir):
    return data_dir / "sf0.01"


@pytest.fixture(scope="module")
def texts(tables):
    return dict(read_sample_rows(tables, "documents", "doc_id", "text"))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.exact_duplicates, queries_sql.EXACT_DUPLICATES, id="exact"
        ),
        pytest.param(queries.near_duplicates, queries_sql.NEAR_DUPLICATES, id="near"),
        pytest.param(
            queries.repeated_passages, queries_sql.REPEATED_PASSAGES, id="passages"
        ),
        pytest.param(
            queries.benchmark_neighbours, queries_sql.BENCHMARK_NEIGHBOURS, id="search"
        ),
    ],
)
def test_query_matches_reference_sql(spark, tables, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(str(tables / f"{name}.parquet")).create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    actual = query(spark, str(tables))
    assert actual.columns == expected.column_names
    assert_rows_equal(actual, collect_rows(expected))


def test_toxicity_recall_and_precision_on_held_out_documents(spark, data_dir):
    labels = dict(read_sample_rows(data_dir / "sf0.1", "labels", "doc_id", "toxic"))
    scores = queries.toxicity_scores(spark, str(data_dir / "sf0.1"))
    confusion_matrix = Counter()
    for doc_id, held_out, predicted in collect_rows(
        scores, "doc_id", "held_out", "predicted"
    ):
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        confusion_matrix[labels.get(doc_id), predicted] += held_out
    # 5% of the documents labeled toxic are junk with no toxic words, which limits recall.
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_token_counts_match_tokenizers_library(spark, tables, texts):
    tokenizer = Tokenizer.from_str(
        ByteLevelBpe.from_file(queries.TOKENIZER_FILE).definition
    )
    counts = map(
        len, tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    )
    assert_rows_equal(
        queries.document_token_counts(spark, str(tables)),
        [
            (doc_id, len(texts[doc_id].encode()), count, count > 1024)
            for doc_id, count in zip(texts, counts)
        ],
    )


def test_personal_data_includes_reference_pii_spans(spark, tables, texts):
    rows = collect_rows(queries.personal_data(spark, str(tables)))
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, spans in rows:
        expected_spans = naive.find_base_pii_spans(texts[doc_id])
        serialized = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in expected_spans
        )
        assert counts == [
            sum(span[0] == kind for span in expected_spans)
            for kind in naive.BASE_PII_PATTERNS
        ]
        assert digest == hashlib.sha256(serialized.encode()).hexdigest()
        assert spans.startswith(serialized)


def test_flags_documents_containing_benchmark_items(spark, tables, texts):
    items = [
        naive.normalize_text(text)
        for (text,) in read_sample_rows(tables, "benchmark", "text")
    ]
    normalized = {doc_id: naive.normalize_text(text) for doc_id, text in texts.items()}
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in normalized.items()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    flagged = queries.benchmark_leaks(spark, str(tables))
    assert_rows_equal(flagged.select("doc_id", "contaminated"), expected)


def test_url_model_agrees_with_rule_based_training_labels(spark, tables):
    rows = collect_rows(
        queries.url_verdicts(spark, str(tables)), "rule", "verdict", "block_score"
    )
    agreements = [
        (score >= 0.5) == (verdict == "block") for rule, verdict, score in rows if rule
    ]
    assert len(rows) == len(read_sample_rows(tables, "pages", "page_id"))
    assert sum(agreements) >= 0.85 * len(agreements)


def test_mixture_matches_target_shares(spark, tables, texts):
    schedule = queries.source_mixture(spark, str(tables))
    selected_sizes = collect_rows(
        schedule.where("selected").groupBy("source", "share").sum("size")
    )
    total_size = sum(size for *_, size in selected_sizes)
    assert schedule.count() == len(texts)
    assert all(
        size / total_size == pytest.approx(share, abs=0.005)
        for _, share, size in selected_sizes
    )


def test_shards_are_balanced_with_contiguous_slots(spark, tables, texts):
    assignments = queries.shard_assignment(spark, str(tables))
    assert_rows_equal(
        assignments.select("doc_id", "size", "text_crc32"),
        [
            (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
            for doc_id, text in texts.items()
        ],
    )
    shard_sizes = dict(collect_rows(assignments.groupBy("shard").sum("size")))
    assert sorted(shard_sizes) == list(range(16)) and max(
        shard_sizes.values()
    ) < 1.001 * min(shard_sizes.values())
    counts = collect_rows(assignments.groupBy("shard").count())
    expected = [(shard, slot) for shard, count in counts for slot in range(count)]
    assert_rows_equal(assignments.select("shard", "slot"), expected)


def test_secrets_match_reference_with_few_extra_detections(spark, tables, texts):
    rows = collect_rows(queries.leaked_secrets(spark, str(tables)))
    docs_with_extra_spans = 0
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, spans in rows:
        expected_spans = naive.find_known_secrets(texts[doc_id])
        serialized = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in expected_spans
        )
        kinds = [kind for kind, _, _ in expected_spans]
        assert counts == [kinds.count(kind) for kind in ("assign", "access", "hex")]
        assert digest == hashlib.sha256(serialized.encode()).hexdigest()
        assert (
            ",".join(span for span in spans.split(",") if "random" not in span)
            == serialized
        )
        docs_with_extra_spans += "random" in spans
    assert docs_with_extra_spans <= 0.002 * len(rows)


def test_whitened_embeddings_match_dense_covariance_reference(spark, tables, tmp_path):
    rows = read_sample_rows(tables, "embeddings", "vec_id", "embedding")
    rows += [(10_000 + number, rows[0][1]) for number in range(250)]
    invalid_rows = [
        (-n, [value] * 64) for n, value in enumerate([None, math.nan, math.inf], 2)
    ]
    schema = CORPUS_TABLES["embeddings"]
    write_parquet(
        tmp_path / "embeddings.parquet", [*rows, *invalid_rows, (-1, None)], schema
    )
    result = queries.whitened_embeddings(spark, str(tmp_path)).orderBy(
        "vec_id", "component"
    )
    actual = {
        name: np.reshape(values, (-1, 16))
        for name, values in result.toArrow().to_pydict().items()
    }

    ids, vectors = zip(*sorted(rows))
    points = np.floor(64 * np.array(vectors)).astype(np.int64)
    unique_points = np.unique(points, axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(unique_points.T, bias=True))
    whitened = (
        (points - unique_points.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues)
    )[:, :-17:-1]
    whitened *= np.sign((whitened * actual["whitened"]).sum(axis=0))
    deviations = ((len(unique_points) * points - unique_points.sum(axis=0)) ** 2).sum(
        axis=1
    )
    assert (actual["vec_id"].T == ids).all() and (
        actual["component"] == range(1, 17)
    ).all()
    assert (actual["n"] == len(unique_points)).all() and (
        actual["deviation"].T == deviations
    ).all()
    assert np.allclose(actual["whitened"], whitened, rtol=0, atol=1e-9)
    assert np.allclose(
        actual["explained"], eigenvalues[:-17:-1] / eigenvalues.sum(), rtol=1e-12
    )
    assert 0 < actual["identity_error"].max() < 1e-12
