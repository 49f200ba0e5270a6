"""Tests that serialized tasks can be unpickled on executors without this library installed."""

import pickle
import subprocess
import sys

from pyspark.serializers import CloudPickleSerializer

from factatlas.llm import (
    decontamination,
    lexical_search,
    near_dedup,
    substring_dedup,
    token_counts,
    toxicity,
    whitening,
)
from factatlas.llm.span_tagger import SpanTagger
from tests.llm.corpus import documents

UNPICKLE_WITHOUT_LIBRARY_SCRIPT = """
import pickle, sys
from pyspark.core import broadcast
broadcast._from_id = int  # Broadcast values travel apart from the tasks.
sys.modules["factatlas"] = None
for task in pickle.load(sys.stdin.buffer):
    pickle.loads(task)
"""


def test_tasks_unpickle_without_library_installed(spark, monkeypatch):
    pickled_tasks = []
    original_dumps = CloudPickleSerializer.dumps

    def capture_task(serializer, task):
        pickled_tasks.append(original_dumps(serializer, task))
        return pickled_tasks[-1]

    monkeypatch.setattr(CloudPickleSerializer, "dumps", capture_task)
    docs = documents(spark, [])
    toxicity.score_toxicity(docs, SpanTagger())
    token_counts.count_tokens(
        docs, token_counts.ByteLevelBpe.from_file("byte_bpe_50k.json")
    )
    decontamination.find_leaks(docs, docs.toDF("item_id", "text"))
    near_dedup.find_near_duplicates(docs)
    substring_dedup.remove_repeats(docs)
    lexical_search.rank_documents(docs, docs.toDF("query_id", "text"))
    embeddings_df = spark.range(2).selectExpr("array(id) AS embedding")
    whitening.whiten(embeddings_df, whitening.fit_whitening(embeddings_df))

    assert len(pickled_tasks) > 10
    command = [sys.executable, "-c", UNPICKLE_WITHOUT_LIBRARY_SCRIPT]
    result = subprocess.run(
        command, input=pickle.dumps(pickled_tasks), capture_output=True, check=False
    )
    assert result.returncode == 0, result.stderr.decode()
