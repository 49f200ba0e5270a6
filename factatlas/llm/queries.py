"""Queries that run each corpus operator on a directory of ``CORPUS_TABLES`` with production settings.

Results are compact reports: where an operator returns texts or spans, the query returns digests.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factatlas.functions.columns import with_optimizer_barrier
from factatlas.llm import (
    character_models,
    decontamination,
    exact_dedup,
    lexical_search,
    mixing,
    near_dedup,
    pii,
    secret_scan,
    sharding,
    substring_dedup,
    token_counts,
    toxicity,
    url_filter,
    whitening,
)
from factatlas.llm.span_tagger import SpanTagger
from factatlas.llm.tables import read_corpus_table, stored_size_bytes, text_or_empty
from factatlas.llm.url_filter import ALLOW, BLOCK, UrlRule
from factatlas.sources.tables import estimate_size_bytes
from factatlas.sources.workspace import materialize, new_scratch_path

# Minimum file split size that Spark assigns to a task.
MIN_SPLIT_BYTES = 4 << 20

NUM_SHARDS = 16
CONTEXT_TOKENS = 1024
TOKENIZER_FILE = "byte_bpe_50k.json"
MIN_REPEAT_WORDS = 13
NUM_COMPONENTS = 16
# Quantization grid for comparing embeddings: steps per unit, and the zero point.
GRID_STEPS = 64
GRID_ORIGIN = 1_000_000
NEAR_DUPLICATE_SIMILARITY = near_dedup.Similarity(shingle_words=3, threshold=0.85)
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def _read_documents(spark: SparkSession, tables: str) -> DataFrame:
    return read_corpus_table(spark, tables, "documents")


def _read_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Read IDs and texts, repartitioning if the table is too small to give every core a split."""
    docs = _read_documents(spark, tables)
    num_cores = spark.sparkContext.defaultParallelism
    if estimate_size_bytes(docs) < num_cores * MIN_SPLIT_BYTES:
        docs = docs.repartition(num_cores, "doc_id")
    return docs.select("doc_id", "text")


def _is_held_out() -> Column:
    """Flag the 20% of documents whose labels are reserved for evaluation and never trained on."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_toxicity_tagger(spark: SparkSession, tables: str) -> SpanTagger:
    """Train the toxicity tagger on the labelled documents, excluding the held-out set."""
    labels_df = read_corpus_table(spark, tables, "labels").where(~_is_held_out())
    return toxicity.train_on_documents(_read_documents(spark, tables), labels_df)


def build_initial_slot_map(docs: DataFrame) -> DataFrame:
    """Build the first version of the slot map that assigns documents to ``NUM_SHARDS`` shards."""
    path = new_scratch_path(docs.sparkSession, "slot-maps")
    sharding.save_slot_map(sharding.plan_slot_map(docs, NUM_SHARDS), path)
    return sharding.load_slot_map(docs.sparkSession, path)


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's position in an even interleaving that downweights oversized sources."""
    docs = _read_documents(spark, tables)
    return mixing.mix_sources(docs, mixing.compute_tempered_weights(docs))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's toxicity score, prediction, toxic spans and held-out flag."""
    docs = _read_texts(spark, tables)
    return toxicity.score_toxicity(docs, train_toxicity_tagger(spark, tables)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "toxicity.spans",
    )


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring ASCII case."""
    lowercase_text = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    docs = (
        _read_texts(spark, tables)
        .withColumn("text", with_optimizer_barrier(lowercase_text))
        .withColumn("text_sha256", F.sha2("text", 256))
    )
    return exact_dedup.find_exact_duplicates(docs, carry=["text_sha256"])


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    docs = _read_texts(spark, tables)
    counts_df = token_counts.count_tokens(
        docs, token_counts.ByteLevelBpe.from_file(TOKENIZER_FILE)
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return whether each page's URL is allowed. Hostnames are segmented using the pages' vocabulary."""
    pages_df = read_corpus_table(spark, tables, "pages")
    text_df = pages_df.select(F.regexp_replace("html", "<[^<>]*+>", " ").alias("text"))
    return url_filter.classify_urls(
        pages_df, URL_RULES, url_filter.count_words(text_df)
    )


def _summarize_spans(spans_df: DataFrame, base_kinds: list[str]) -> DataFrame:
    """Return per-document counts and a digest of the ``base_kinds`` spans, plus all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column | str) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Return per-document counts and a digest of high-confidence PII, plus all spans."""
    spans_df = pii.find_pii(_read_texts(spark, tables))
    return _summarize_spans(
        spans_df, [recognizer.kind for recognizer in pii.HIGH_CONFIDENCE_RECOGNIZERS]
    )


def leaked_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Return per-document counts and a digest of secrets in known formats, plus all spans."""
    samples = character_models.generate_training_samples(_read_documents(spark, tables))
    spans_df = secret_scan.find_secrets(
        _read_texts(spark, tables), character_models.train_models(samples)
    )
    return _summarize_spans(spans_df, [rule.kind for rule in secret_scan.RULES])


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Count each document's words duplicated from earlier documents, and hash the remaining text."""
    single_spaced = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return substring_dedup.remove_repeats(
        _read_texts(spark, tables), MIN_REPEAT_WORDS
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(single_spaced, 256).alias("kept_sha256"),
    )


def shard_assignment(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each document a shard and a position within it, balancing shards by byte size.

    ``slot`` is the position in the shard, and ``virtual_slot`` is the slot map's unit of assignment.
    ``grown_shard`` is null: the map is size-based, so an ID does not determine a document's shard
    after more shards are added.
    """
    docs = _read_documents(spark, tables).withColumns(
        {"size": stored_size_bytes(), "text_crc32": F.crc32(text_or_empty())}
    )
    # The slot depends on the text only when the ID is null, so avoid shuffling all other texts.
    pruned_df = docs.withColumn("text", F.when(F.isnull("doc_id"), F.col("text")))
    return sharding.assign_shards(pruned_df, build_initial_slot_map(docs)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        F.col("slot").alias("virtual_slot"),
    )


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage, and report the matching items."""
    docs = _read_texts(spark, tables)
    benchmark_df = read_corpus_table(spark, tables, "benchmark")
    return decontamination.flag_leaks(
        docs, decontamination.find_leaks(docs, benchmark_df)
    )


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is retained."""
    return near_dedup.find_near_duplicates(
        _read_texts(spark, tables), NEAR_DUPLICATE_SIMILARITY
    )


def _quantize_embeddings(embeddings_df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and the integer ``point`` of each valid embedding within the grid's range."""

    def quantize(value: Column) -> Column:
        scaled = GRID_STEPS * value.cast("double")
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled) + GRID_ORIGIN)

    point = with_optimizer_barrier(F.transform("embedding", quantize)).alias("point")
    return embeddings_df.select("vec_id", point).where(
        whitening.is_valid_vector("point")
    )


def _scaled_squared_distance(train_df: DataFrame, count: int) -> Column:
    """Return a ``point``'s squared distance from the fitted mean, times ``count ** 2`` to be exact."""
    sums_df = (
        train_df.select(F.posexplode("point")).groupBy("pos").agg(F.try_sum("col"))
    )
    sums = F.lit([total for _, total in sorted(sums_df.collect())]).cast(
        "ARRAY<BIGINT>"
    )
    diffs = F.zip_with(
        "point",
        sums,
        lambda value, total: F.try_subtract(F.try_multiply(value, F.lit(count)), total),
    )
    zero = F.lit(0).cast("long")
    return F.aggregate(diffs, zero, lambda acc, x: F.try_add(acc, F.try_multiply(x, x)))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Return each valid embedding's whitened coordinate along each top principal component.

    Embeddings are quantized and the model is fitted on the ``n`` distinct points, so duplicates do
    not bias the components. ``deviation`` is null if it overflows 64 bits.
    """
    points_df = materialize(
        _quantize_embeddings(read_corpus_table(spark, tables, "embeddings"))
    )
    train_df = materialize(points_df.select("point").distinct())
    model = whitening.fit_whitening(train_df, "point", NUM_COMPONENTS)
    deviation = _scaled_squared_distance(
        train_df.where(F.size("point") == len(model.mean)), model.count
    )
    return (
        whitening.whiten(points_df, model, "point")
        .withColumn("deviation", deviation)
        .select(
            "vec_id", "deviation", F.posexplode("whitened").alias("before", "whitened")
        )
        .select(
            "vec_id",
            (F.col("before") + 1).alias("component"),
            F.lit(model.count).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(F.lit(model.explained), "before").alias("explained"),
            F.lit(whitening.identity_error(train_df, model, "point")).alias(
                "identity_error"
            ),
        )
    )


def benchmark_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 10 documents for each benchmark item by bag-of-words relevance."""
    queries_df = read_corpus_table(spark, tables, "benchmark").withColumnRenamed(
        "item_id", "query_id"
    )
    hits_df = lexical_search.rank_documents(_read_texts(spark, tables), queries_df)
    return hits_df.withColumnRenamed("query_id", "item_id")
