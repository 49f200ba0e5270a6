"""Size thresholds at which a job switches from its simplest plan to one suited to large data.

Each limit can be overridden in the Spark config. Only the last two cause data to be rejected or
skipped.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark config setting with a default value."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in this session, or the default."""
        return int(spark.conf.get(self.setting, str(self.default)))


# A join key or window partition with more rows than this may be split across several tasks.
HOT_KEY_ROWS = IntSetting("spark.factatlas.hotKeyRows", 100_000)

# Approximate number of term vector entries that one task compares with the query terms.
TILE_ENTRIES = IntSetting("spark.factatlas.tileEntries", 500_000)

# A saved table of up to this many bytes is counted or grouped in a single task, without a shuffle.
SINGLE_TASK_BYTES = IntSetting("spark.factatlas.oneTaskBytes", 1 << 20)

# Page data up to this many bytes is deduplicated by a full shuffle, with no duplicate check first.
FULL_SHUFFLE_BYTES = IntSetting("spark.factatlas.wholeShuffleBytes", 32 << 20)

# Up to this many search terms or ids are inlined in the plan as literals, enabling file pruning.
LITERAL_TERMS = IntSetting("spark.factatlas.literalTerms", 2_000)

# Up to this many key hashes, of eight bytes each, are broadcast to prefilter a join's input.
BROADCAST_KEYS = IntSetting("spark.factatlas.broadcastKeys", 2_000_000)

# A query batch that matches at most this many postings is scored exhaustively. So is a small batch
# whose clause count is at most 1/500 of this limit.
DIRECT_PAIRS = IntSetting("spark.factatlas.directPairs", 5_000_000)

# In larger batches, only posting lists up to this size may be rescanned for every query.
SHORT_LIST = IntSetting("spark.factatlas.shortList", 200)

# For a document in up to this many long posting lists, the list pairs are generated per document.
PAIRED_LISTS = IntSetting("spark.factatlas.pairedLists", 256)

# Target number of rows per task when grouping scores and postings.
TASK_ROWS = IntSetting("spark.factatlas.taskRows", 250_000)

# A saved index gets one term bucket directory per this many bytes of stored documents.
BUCKET_BYTES = IntSetting("spark.factatlas.bucketBytes", 1 << 30)

# A search can skip the postings of a large index in blocks of about this many documents.
BLOCK_DOCUMENTS = IntSetting("spark.factatlas.blockDocuments", 1024)

# A document store of up to this many bytes is read with a full scan instead of lookups by id.
FULL_SCAN_BYTES = IntSetting("spark.factatlas.wholeScanBytes", 32 << 20)

# Target bytes of stored documents per task when building and sorting the inverted index postings.
INVERTED_BYTES = IntSetting("spark.factatlas.invertedBytes", 8 << 20)

# Each JSON line is built in memory, so writing a title with more records than this is rejected.
LINE_RECORDS = IntSetting("spark.factatlas.lineRecords", 1_000_000)

# Templates that call each other twice expand exponentially. If expansion would insert more than
# this many characters into a page, the page is reported and left unexpanded.
INSERTED_CHARS = IntSetting("spark.factatlas.insertedChars", 50_000_000)
