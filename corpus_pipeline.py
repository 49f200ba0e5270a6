"""Pipeline that turns raw documents into training shards in five checkpointed stages.

Each stage takes the Spark session, the previous stage's output, and the corpus table directory.
Every stage except the last returns a subset of its input rows with all columns unchanged.

Null text is treated as empty and is never flagged as toxic, duplicate, or contaminated. From the
second stage on, rows with a null id are dropped and duplicate rows are removed. Empty input gives
empty output, and text is never truncated. Near-deduplication keeps the lowest id, and all other
ties are broken deterministically, so reruns produce the same shards.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from factatlas.llm import decontamination, mixing, near_dedup, sharding, toxicity
from factatlas.llm.queries import build_initial_slot_map, train_toxicity_tagger
from factatlas.llm.tables import read_corpus_table
from factatlas.session import build_session
from factatlas.sources.workspace import IterationCheckpoint, scratch_scope


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a toxic span."""
    return toxicity.drop_toxic(docs, train_toxicity_tagger(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% five-word shingle overlap)."""
    similarity = near_dedup.Similarity(shingle_words=5, threshold=0.8)
    return near_dedup.drop_near_duplicates(docs, similarity)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    leaks = decontamination.find_leaks(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_leaks(docs, leaks)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample overrepresented sources and interleave all sources evenly."""
    return mixing.select_scheduled_rows(
        docs, mixing.mix_sources(docs, mixing.compute_tempered_weights(docs))
    )


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``slot``, ``shard`` and ``position`` columns, overwriting any that already exist.

    Shards are balanced by byte size, and positions preserve the order of the saved mixture.
    """
    return sharding.assign_shards(docs, build_initial_slot_map(docs), keep_order=True)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_target_weights),
    ("sharding", deal_into_shards),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, checkpointing each stage's output to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint(spark)
    for _, stage in STAGES:
        with scratch_scope(spark):
            docs = checkpoint.replace(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the output partitioned by shard."""
    parser = ArgumentParser(description="Turn raw documents into training shards.")
    parser.add_argument(
        "tables", help="the folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a new folder for the shards")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    args = parser.parse_args()
    sharded_df = run_pipeline(build_session(args.master), args.tables)
    sharded_df.write.partitionBy("shard").parquet(args.output)


if __name__ == "__main__":
    main()
