"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF is trained on a sample of labelled documents capped by ``SampleLimits``. It then tags every
token of every document in the same stage as the scan, without a shuffle.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factatlas.functions.columns import with_optimizer_barrier
from factatlas.llm.arrays import find_true_spans, concat_ranges
from factatlas.llm.batches import build_struct_lists, make_text_udf
from factatlas.llm.span_tagger import SpanTagger, TokenizedTexts, label_tokens
from factatlas.llm.tables import select_texts_with_id
from factatlas.sources.workspace import materialize, scratch_scope

THRESHOLD = 0.5
TOXICITY_SCHEMA = (
    "STRUCT<score: DOUBLE, spans: ARRAY<STRUCT<start: INT, end: INT, score: DOUBLE>>>"
)


@dataclass(frozen=True)
class SampleLimits:
    """Maximum training documents and total text bytes per class (toxic and clean)."""

    docs: int = 4_000
    text_bytes: int = 4 << 20


def _collect_training_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> pa.Table:
    """Collect a sample of labelled texts within ``limits``, sorted by ``doc_id``.

    Documents are sampled by a hash of their id. If a class exceeds the byte limit, its longest
    texts are dropped first. Only ids and the sampled texts are shuffled.
    """
    texts = select_texts_with_id(docs)
    with scratch_scope(docs.sparkSession):
        matched_labels = materialize(
            labels.join(texts.select("doc_id"), "doc_id", "left_semi")
        )
        sampled_labels = reduce(
            DataFrame.union,
            (
                matched_labels.where(F.col("toxic") == toxic)
                .orderBy(F.xxhash64("doc_id"))
                .limit(limits.docs)
                for toxic in (False, True)
            ),
        )
        sample = materialize(texts.join(F.broadcast(sampled_labels), "doc_id"))
        sizes = sample.select(
            "doc_id", "toxic", F.octet_length("text").alias("size")
        ).distinct()
        cumulative_bytes = F.sum("size").over(
            Window.partitionBy("toxic").orderBy("size", "doc_id")
        )
        within_limit = sizes.withColumn(
            "fits", cumulative_bytes <= limits.text_bytes
        ).where("fits")
        selected = sample.join(
            F.broadcast(within_limit), "doc_id", "left_semi"
        ).dropDuplicates(["doc_id"])
        return selected.toArrow().sort_by("doc_id")


def train_on_spans(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> SpanTagger:
    """Train a tagger on span-level ``labels``: ``doc_id`` and ``spans`` of ``start`` and ``end``.

    A token is toxic if it starts within a span. An empty ``spans`` array marks a clean document,
    and rows with a null array are ignored.
    """
    valid_labels = labels.select(
        "doc_id", "spans", (F.size("spans") > 0).alias("toxic")
    ).dropna()
    sample = _collect_training_sample(docs, valid_labels, limits)
    tokens = TokenizedTexts.of(sample["text"].combine_chunks())
    spans = sample["spans"].combine_chunks()
    token_keys = tokens.texts << 32 | tokens.starts
    text_indices = pc.list_parent_indices(spans).to_numpy()
    offsets = (
        spans.flatten().field(name).fill_null(0).to_numpy() for name in ("start", "end")
    )
    start_idx, end_idx = (
        np.searchsorted(token_keys, text_indices << 32 | offset) for offset in offsets
    )
    is_toxic = np.zeros(len(token_keys), bool)
    is_toxic[concat_ranges(start_idx, np.maximum(end_idx - start_idx, 0))] = True
    return SpanTagger.trained_on(tokens, is_toxic)


def train_on_documents(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> SpanTagger:
    """Train a tagger on document-level ``labels``: ``doc_id`` and ``toxic`` (0 or 1).

    Token labels are inferred from the document labels. Null labels and labels for unknown
    documents are ignored, and a document with conflicting labels is treated as toxic. Without both
    toxic and clean examples, the tagger flags nothing.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.bool_or(F.col("toxic") == 1).alias("toxic")
    )
    sample = _collect_training_sample(docs, doc_labels, limits)
    tokens = TokenizedTexts.of(sample["text"].combine_chunks())
    pa.default_memory_pool().release_unused()
    return SpanTagger.trained_on(
        tokens, label_tokens(tokens, sample["toxic"].to_numpy())
    )


def predict_toxicity(tagger: SpanTagger, text: Column | str) -> Column:
    """Return a struct column of a text's ``score`` and toxic ``spans``; see ``score_toxicity``."""

    def tag_toxic_spans(texts: pa.Array) -> pa.Array:
        tokens = TokenizedTexts.of(texts)
        marginals = tagger.marginals(tokens)
        scores = np.zeros(len(texts))
        np.maximum.at(scores, tokens.texts, marginals)
        start_idx, end_idx = find_true_spans(marginals >= THRESHOLD, tokens.borders)
        spans = build_struct_lists(
            np.searchsorted(start_idx, tokens.borders),
            start=tokens.starts[start_idx],
            end=tokens.ends[end_idx - 1],
            score=np.maximum.reduceat(marginals, start_idx),
        )
        return pa.StructArray.from_arrays([scores, spans], ["score", "spans"])

    return make_text_udf(tag_toxic_spans, TOXICITY_SCHEMA)(text)


def score_toxicity(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Add a ``toxicity`` struct column with the overall ``score`` and toxic ``spans`` of ``text``.

    A span is a run of tokens with marginal probability of at least ``THRESHOLD``, given as
    ``start`` and exclusive ``end`` code point offsets. Spans and texts are scored by their maximum
    marginal, because a sum would grow with the length of a clean text.

    Null texts and texts without tokens score 0. All rows, including duplicates, and all columns
    are preserved, except that an existing ``toxicity`` column is overwritten.
    """
    return docs.withColumn(
        "toxicity", with_optimizer_barrier(predict_toxicity(tagger, "text"))
    )


def drop_toxic(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Return the rows with a toxicity score below ``THRESHOLD``, unchanged."""
    return docs.where(predict_toxicity(tagger, "text")["score"] < THRESHOLD)
