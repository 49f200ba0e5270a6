"""Telling random strings from ordinary identifiers, by a character Markov model of each.

Both models give the probability of a character after the one before it. The *evidence* of a string
is the logarithm of how much likelier the model of random strings makes it. Counting, smoothing and
scoring are all built-in expressions.
"""

import json
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factatlas.functions.columns import with_optimizer_barrier, let
from factatlas.llm.tables import select_texts_with_id

# The characters of keys and identifiers. Any other is a border, and has the number 0.
ALPHABET = string.digits + string.ascii_uppercase + string.ascii_lowercase + "+/_-"
NUM_SYMBOLS = len(ALPHABET) + 1

# The share of every prediction that is spread evenly, so that no single odd pair decides a string.
PROBABILITY_FLOOR_SHARE = 0.05

# The bound on the corpus sample: so many documents, and so many identifiers from each.
SAMPLE_DOCUMENTS = 2000
SAMPLES_PER_DOCUMENT = 16
WORD = r"[A-Z]?[a-z]{2,24}+"
WORDS_PER_IDENTIFIER = 3


def _encode_bigrams(text: Column | str) -> Column:
    """For each character, the number of the pair that it forms with the one before it."""

    def paired(symbols: Column) -> Column:
        def pair(symbol: Column, at: Column) -> Column:
            return F.coalesce(F.get(symbols, at - 1), F.lit(0)) * NUM_SYMBOLS + symbol

        return F.transform(symbols, pair)

    characters = F.array_remove(F.split(text, ""), "")
    return let(
        F.transform(characters, lambda one: F.position(one, F.lit(ALPHABET))), paired
    )


@dataclass(frozen=True)
class CharacterModels:
    """Both models, as the difference of their log-probabilities for every pair of symbols."""

    log_ratios: Sequence[float] = (0.0,) * NUM_SYMBOLS**2

    def evidence(self, text: Column | str) -> Column:
        """The log-likelihood ratio of a string, in nats: above 0 if it rather looks random."""
        table = F.from_json(F.lit(json.dumps(self.log_ratios)), "ARRAY<DOUBLE>")
        return F.aggregate(
            _encode_bigrams(text), F.lit(0.0), lambda total, pair: total + table[pair]
        )


def _log_probability(count: str) -> Column:
    """Of a row's ``pair``, by Witten-Bell interpolation with the frequency of its second symbol."""
    first = Window.partitionBy(F.floor(F.col("pair") / NUM_SYMBOLS))
    second = Window.partitionBy(F.col("pair") % NUM_SYMBOLS)
    weight = F.sum(count).over(second) + 1
    frequency = weight / F.sum(weight).over(first)
    followers = F.greatest(F.count_if(F.col(count) > 0).over(first), F.lit(1))
    learned = (F.col(count) + followers * frequency) / (
        F.sum(count).over(first) + followers
    )
    return F.ln(
        (1 - PROBABILITY_FLOOR_SHARE) * learned + PROBABILITY_FLOOR_SHARE / NUM_SYMBOLS
    )


def train_models(samples: DataFrame) -> CharacterModels:
    """Fit both models to all rows of ``text`` and the boolean ``is_random``.

    Rows with a null in either are ignored, and repeated ones count again. A model without samples
    finds all characters equally likely. The counts have ``SYMBOLS ** 2`` rows for any input.
    """
    seen = samples.select("is_random", F.explode(_encode_bigrams("text")).alias("pair"))
    possible = samples.sparkSession.range(NUM_SYMBOLS**2, numPartitions=1).toDF("pair")
    is_random = F.col("is_random")
    counts = (
        seen.unionByName(possible, allowMissingColumns=True)
        .groupBy("pair")
        .agg(
            F.count_if(is_random).alias("random"),
            F.count_if(~is_random).alias("ordinary"),
        )
    )
    log_ratio = F.round(_log_probability("random") - _log_probability("ordinary"), 6)
    by_pair = counts.repartition(1).select("pair", log_ratio).collect()
    return CharacterModels(tuple(ratio for _, ratio in sorted(by_pair)))


def _hash_choice(draw: Column, purpose: str, options: int) -> Column:
    return F.pmod(F.xxhash64(draw, F.lit(purpose)), F.lit(options)).cast("int")


def _generate_identifier(words: Column, draw: Column) -> Column:
    """Words joined in one of the usual naming styles, and sometimes numbered."""
    lower = F.transform(words, lambda word: F.lower(word))
    capitalised = F.transform(words, lambda word: F.initcap(word))
    styles = [
        *(F.array_join(lower, joint) for joint in ("_", "-", "/", "")),
        *(F.array_join(capitalised, joint) for joint in ("", "-")),
        F.concat(lower[0], *(capitalised[at] for at in range(1, WORDS_PER_IDENTIFIER))),
        F.upper(F.array_join(words, "_")),
    ]
    number = _hash_choice(draw, "number", 2100).cast("string")
    endings = [F.concat(F.lit(joint), number) for joint in ("", "_", "-", "/")]
    ending = F.get(F.array(*endings), _hash_choice(draw, "ending", 5 * len(endings)))
    return F.concat_ws(
        "", F.elt(_hash_choice(draw, "style", len(styles)) + 1, *styles), ending
    )


def _generate_random_key(draw: Column) -> Column:
    """Hash bits in one of the usual encodings of keys."""
    hexadecimal = F.sha2(draw.cast("string"), 384)
    base64 = F.base64(F.unhex(hexadecimal))
    alphanumeric = F.translate(base64, "+/", "")
    encodings = [
        hexadecimal,
        base64,
        F.translate(base64, "+/", "-_"),
        alphanumeric,
        F.translate(alphanumeric, string.ascii_lowercase, ""),
        F.translate(alphanumeric, string.ascii_uppercase, ""),
    ]
    encoded = F.elt(_hash_choice(draw, "encoding", len(encodings)) + 1, *encodings)
    return F.left(encoded, 20 + _hash_choice(draw, "length", 21))


def generate_training_samples(
    docs: DataFrame,
    documents: int = SAMPLE_DOCUMENTS,
    per_document: int = SAMPLES_PER_DOCUMENT,
) -> DataFrame:
    """Labelled samples for a corpus that comes without any: ``text`` and ``is_random``.

    Ordinary identifiers are built from words at random places of the corpus, so that they follow
    its languages. Each is matched by one random key. The sample is bounded by ``documents`` ids,
    those with the lowest hashes, and does not depend on the partitioning.
    """
    texts = select_texts_with_id(docs)
    id_hash = F.xxhash64("doc_id")
    lowest = texts.select(id_hash.alias("hash")).orderBy("hash").limit(documents)
    draw = F.col("draw")
    starts = F.size("words") - WORDS_PER_IDENTIFIER + 1
    words = F.slice("words", F.pmod(draw, starts).cast("int") + 1, WORDS_PER_IDENTIFIER)
    labelled = (
        _generate_identifier(F.col("words"), draw),
        F.lit(False),
        _generate_random_key(draw),
        F.lit(True),
    )
    return (
        texts.where(id_hash <= lowest.agg(F.max("hash")).scalar())
        .withColumn(
            "words",
            with_optimizer_barrier(F.regexp_extract_all("text", F.lit(WORD), 0)),
        )
        .where(starts > 0)
        .withColumn("number", F.explode(F.sequence(F.lit(1), F.lit(per_document))))
        .withColumn("draw", F.xxhash64("doc_id", "number"))
        .select("draw", words.alias("words"))
        .distinct()
        .select(F.stack(F.lit(2), *labelled).alias("text", "is_random"))
    )
