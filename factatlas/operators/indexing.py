"""Build postings and ranking statistics from documents.

Each field is inverted within its own row, so building postings needs no shuffle. Even a term that
appears in half of all documents is distributed as evenly as the documents themselves.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factatlas.functions.columns import (
    with_optimizer_barrier,
    slice_from,
    find_positions,
)
from factatlas.functions.text import Analyser
from factatlas.operators.documents import COUNTRY_FIELDS, to_fields
from factatlas.operators.index import TERM_KEY, FieldStats, Index
from factatlas.skew.copies import split_duplicate_candidates
from factatlas.skew.hot_keys import HotKeys
from factatlas.sources.workspace import materialize


def tokenize(fields: DataFrame, analyser: Analyser = Analyser.WORDS) -> DataFrame:
    """Explode ``to_fields`` rows into one row per token, with its zero-based position."""
    exploded_tokens = F.posexplode(analyser.tokens("value")).alias("pos", "term")
    return fields.select("doc_id", "field", exploded_tokens)


def _make_occurrence(term: Column, pos: Column) -> Column:
    return F.struct(term.alias("term"), pos.alias("pos"))


def _occurrences_to_postings(fields: DataFrame) -> DataFrame:
    """Convert rows with a length ``dl`` and sorted ``occurrences`` to one posting per term."""
    occurrences = F.col("occurrences")
    boundaries = F.col("borders")
    dl = F.col("dl")

    def is_boundary(i: Column) -> Column:
        return (
            (i == 0)
            | (i == F.size(occurrences))
            | (occurrences[i]["term"] != occurrences[i - 1]["term"])
        )

    def slice_run(stop: Column, i: Column) -> Column:
        return F.slice(occurrences, boundaries[i] + 1, stop - boundaries[i])

    return (
        fields.withColumn(
            "borders", F.filter(F.sequence(F.lit(0), F.size(occurrences)), is_boundary)
        )
        .withColumn("run", F.explode(F.transform(slice_from(boundaries, 2), slice_run)))
        .select(
            "field",
            F.col("run")[0]["term"].alias("term"),
            "doc_id",
            F.size("run").cast("long").alias("tf"),
            dl.cast("long"),
            F.col("run.pos").alias("positions"),
        )
    )


def build_postings(fields: DataFrame, analyser: Analyser = Analyser.WORDS) -> DataFrame:
    """Build a posting per term of each ``to_fields`` row, with ``tf``, ``dl`` and ``positions``."""
    occurrences = F.sort_array(F.transform(analyser.tokens("value"), _make_occurrence))
    tokenized = fields.withColumn("occurrences", occurrences)
    return _occurrences_to_postings(tokenized.withColumn("dl", F.size("occurrences")))


def build_document_postings(
    docs: DataFrame,
    fields: Sequence[str] = COUNTRY_FIELDS,
    analyser: Analyser = Analyser.WORDS,
) -> DataFrame:
    """Build postings for the given text columns of the documents."""
    return build_postings(to_fields(docs, fields), analyser)


def term_stats(postings: DataFrame) -> DataFrame:
    """Compute the document frequency and total term frequency per field and term."""
    return postings.groupBy(*TERM_KEY).agg(
        F.count("*").alias("df"), F.sum("tf").alias("total_tf")
    )


def is_first_posting_in_field() -> Column:
    """Match exactly one posting per non-empty document field, which avoids distinct counts."""
    return F.col("positions")[0] == 0


def index_stats(postings: DataFrame) -> DataFrame:
    """Compute each field's non-empty document count ``n``, ``tokens`` and mean length ``avgdl``."""
    return (
        postings.where(is_first_posting_in_field())
        .groupBy("field")
        .agg(F.count("*").alias("n"), F.sum("dl").alias("tokens"))
        .withColumn("avgdl", F.col("tokens") / F.col("n"))
    )


def collect_field_stats(
    postings: DataFrame, fields: Sequence[str]
) -> dict[str, FieldStats]:
    """Collect ``index_stats`` into the per-field mapping that ``Index`` stores."""
    stats = {
        row.field: FieldStats(row.n, row.tokens)
        for row in index_stats(postings).collect()
    }
    return {field: stats.get(field, FieldStats()) for field in fields}


def _build_scratch_index(
    docs: DataFrame, postings: DataFrame, fields: Sequence[str], analyser: Analyser
) -> Index:
    persisted = materialize(postings)
    return Index(
        docs,
        persisted,
        term_stats(persisted),
        collect_field_stats(persisted, fields),
        analyser=analyser,
    )


def build_index(
    docs: DataFrame,
    fields: Sequence[str] = COUNTRY_FIELDS,
    analyser: Analyser = Analyser.WORDS,
) -> Index:
    """Index text columns of any DataFrame with a unique ``doc_id``, for use within one job.

    Only the postings are written, to scratch space. Use ``write_index`` for a permanent index.
    """
    return _build_scratch_index(
        docs, build_document_postings(docs, fields, analyser), fields, analyser
    )


def build_partial_index(
    docs: DataFrame,
    fields: Sequence[str],
    terms: Collection[str],
    analyser: Analyser = Analyser.WORDS,
) -> Index:
    """Build an index like ``build_index``, limited to a few query terms known in advance.

    All text is read and contributes to the statistics, so scores match those of the full index.
    Duplicate documents count once and are merged without shuffling their text.
    """
    # Keep the first token of each field until it has been used to count the documents.
    positions = F.array_union(F.array(F.lit(0)), find_positions("words", terms))
    occurrences = F.sort_array(
        F.transform(positions, lambda pos: _make_occurrence(F.get("words", pos), pos))
    )
    tokenized = materialize(
        to_fields(docs, fields)
        .withColumn("words", with_optimizer_barrier(analyser.tokens("value")))
        .withColumn("dl", F.size("words").cast("long"))
        .where(F.col("dl") > 0)
        .select("doc_id", "field", "dl", occurrences.alias("occurrences"))
    )
    duplicate_candidates, unique_rows = split_duplicate_candidates(
        tokenized, "doc_id", "field"
    )
    merged_postings = (
        duplicate_candidates.select("doc_id", "field", "dl", F.inline("occurrences"))
        .groupBy("doc_id", *TERM_KEY, "dl")
        .agg(F.sort_array(F.collect_set("pos")).alias("positions"))
        .withColumn("tf", F.size("positions").cast("long"))
    )
    postings = merged_postings.unionByName(_occurrences_to_postings(unique_rows))
    index = _build_scratch_index(
        docs.dropDuplicates(["doc_id"]), postings, fields, analyser
    )
    return index.with_terms(terms)


def postings_with_df(index: Index) -> DataFrame:
    """Join each posting with the document frequency of its term."""
    frequencies = index.term_stats.select(*TERM_KEY, "df")
    return HotKeys.among(frequencies, TERM_KEY, counts="df").join(
        index.postings, frequencies, "doc_id"
    )
