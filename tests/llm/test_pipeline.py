"""Tests that each pipeline stage drops exactly the expected documents. All texts are synthetic."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from factatlas.llm.tables import CORPUS_TABLES, read_corpus_table
from factatlas.sources.workspace import materialize
from tests.llm.corpus import generate_words, generate_text, with_conflicting_columns
from tests.support.compare import collect_rows, collect_column

pytestmark = pytest.mark.slow

TOXIC = set(range(0, 300, 6))
COPIES = {300, 301}
LEAKS = {302}


def write_tables(spark, directory, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, CORPUS_TABLES[name]).write.parquet(
            f"{directory}/{name}.parquet"
        )
    return str(directory)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(1)
    vocabulary = generate_words(rng, 400)
    benchmark_item = generate_text(rng, 30)
    texts = [rng.choices(vocabulary, k=300) for _ in range(300)]
    for doc_id in TOXIC:
        texts[doc_id][rng.randrange(300)] = "zurgwit"
    texts = [" ".join(words) for words in texts]
    texts += [
        texts[1].upper().replace("É", "é"),
        texts[2] + " more",
        f"{generate_text(rng, 50)} {benchmark_item}",
    ]
    texts += [None, "", " ".join(rng.choices(vocabulary, k=20_000))]
    sources = ["web", "web", "web", "books", None]
    docs = [(n, text, None, sources[n % 5], None) for n, text in enumerate(texts)]
    return write_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=[*docs, docs[3], (None, "no id", "en", "web", 5)],
        labels=[(n, None, int(n in TOXIC)) for n in range(200)],
        benchmark=[(1, benchmark_item), (2, None)],
    )


def test_each_stage_produces_expected_output(spark, tables):
    docs = with_conflicting_columns(read_corpus_table(spark, tables, "documents"))
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, materialize(stage(spark, docs, tables))
        assert docs.dtypes == input_docs.dtypes and docs.exceptAll(input_docs).isEmpty()
        dropped_ids[name] = set(collect_column(input_docs, "doc_id")) - set(
            collect_column(docs, "doc_id")
        )
    assert dropped_ids["toxicity"] == TOXIC
    assert dropped_ids["near_duplicates"] == COPIES | {None}
    assert dropped_ids["decontamination"] == LEAKS
    dropped_web_count = sum(doc_id % 5 < 3 for doc_id in dropped_ids["mixing"])
    assert dropped_web_count > 25 and dropped_web_count > 0.8 * len(
        dropped_ids["mixing"]
    )

    retained_ids = sorted(collect_column(docs, "doc_id"))
    assert len(retained_ids) == len(set(retained_ids))
    files = sorted(file.removeprefix("file://") for file in docs.inputFiles())
    mixture_order = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    _, last_stage = corpus_pipeline.STAGES[-1]
    for sharded in last_stage(spark, docs, tables), corpus_pipeline.run_pipeline(
        spark, tables
    ):
        assert sorted(collect_column(sharded, "doc_id")) == retained_ids
        assert len(set(collect_rows(sharded, "shard", "position"))) == len(retained_ids)
        ordered_rows = collect_rows(
            sharded.orderBy("shard", "position"), "shard", "doc_id"
        )
        assert ordered_rows == sorted(
            ordered_rows, key=lambda row: (row[0], mixture_order.index(row[1]))
        )


def test_empty_tables_produce_no_shards(spark, tmp_path):
    tables = write_tables(spark, tmp_path, documents=[], labels=[], benchmark=[])
    assert corpus_pipeline.run_pipeline(spark, tables).isEmpty()
