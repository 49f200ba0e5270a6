"""Bloom filtering of rows against a key set of any size, without shuffling the rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factatlas.limits import BROADCAST_KEYS
from factatlas.sources.workspace import materialize

# Number of bits each key sets in its Bloom filter word.
BITS_PER_KEY = 3


def sieve(
    df: DataFrame, keys: DataFrame, *key_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys`` and rows that definitely do not.

    The keys are broadcast as a blocked Bloom filter of at most ``BROADCAST_KEYS`` words.
    """
    word_index = F.pmod(
        F.xxhash64(*key_columns), F.lit(BROADCAST_KEYS.of(df.sparkSession))
    )
    mask = F.lit(0)
    for seed in range(BITS_PER_KEY):
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.hash(*key_columns, F.lit(seed))
        )
        mask = mask.bitwiseOR(bit)
    bloom_filter = materialize(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = (bloom_filter["_word"] == word_index) & (
        bloom_filter["_bits"].bitwiseAND(mask) == mask
    )
    return tuple(
        df.join(F.broadcast(bloom_filter), might_contain, how)
        for how in ("left_semi", "left_anti")
    )
