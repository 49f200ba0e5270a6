"""Readers for XML dump files.

Spark's XML source reads each file in one task, and merges a truncated page with the next one.
Dumps are therefore read as text and split into *chunks* at every ``<page>``, which distributes
files of any size across the cluster, and each chunk is parsed independently.

The rare page that contains a quoted or nested ``<page>`` is split into chunks that look malformed.
Their unmatched tags identify which belong together, and those are concatenated and reparsed.
Their text is materialized on the first pass, so they do not require a second scan of the dump.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factatlas.skew.joins import semi_join
from factatlas.skew.windows import OrderedGroups
from factatlas.sources import page_xml
from factatlas.sources.files import source_file_name
from factatlas.sources.fragments import split_at_page_boundaries
from factatlas.sources.page_xml import (
    CLOSING_TAG_PATTERN,
    OPENING_TAG,
    SECTION_END_PATTERN,
    SECTION_START_PATTERN,
)
from factatlas.sources.tables import collect_distinct_if_few, coalesce_if_small
from factatlas.sources.workspace import materialize

TEXT_READ_OPTIONS = {"lineSep": OPENING_TAG, "recursiveFileLookup": "true"}
COMPRESSED_FILE_PATTERN = r"(?i)\.(?:bz2|deflate|gz|gzip|lz4|snappy|zstd?)$"
GLOB_CHAR_PATTERN = r"[\\*?\[\]{}]"

# A chunk is keyed by file and position. ``place`` is a struct of piece (part file), block and number.
CHUNK_KEY = ["file_name", "place"]
# Sort order of tokens (page tags and section delimiters). ``nth`` is the index within the chunk.
TAG_ORDER_COLS = ["place", "nth"]
# A rescan may split a file into different blocks, so it identifies chunks by these hashes instead.
FINGERPRINT_COLS = ["piece_id", "checksum"]
# Matches a closing tag that cannot belong to the chunk's own opening tag.
CLOSES_EARLIER_PAGE_PATTERN = rf"(?s)\A(?>(?!{OPENING_TAG})|.*?(?:{CLOSING_TAG_PATTERN}|{SECTION_END_PATTERN})).*?{CLOSING_TAG_PATTERN}"

# Consecutive chunks are binned to turn the range join between chunks and spans into an equi-join.
CHUNKS_PER_BIN = 64

# A one-to-one transform from pages to smaller rows that passes unknown columns through.
PageTransform = Callable[[DataFrame], DataFrame]


def _identity_transform(pages: DataFrame) -> DataFrame:
    return pages


def _closes_earlier_section(xml: Column) -> Column:
    """Check whether a chunk may close a comment or processing instruction from an earlier chunk.

    Their end delimiters are legal text, so such a chunk can still look well-formed.
    """
    has_end_delimiter = xml.contains("-->") | xml.contains("?>")
    return has_end_delimiter & page_xml.mask_sections(xml).rlike(SECTION_END_PATTERN)


def _extract_unquoted_page_tags(partial_chunks: DataFrame) -> DataFrame:
    """Extract the page tags outside any section in ``loose_xml``, each with a ``closes`` flag."""
    pattern = (
        f"{page_xml.PAGE_TAG_PATTERN}|{SECTION_START_PATTERN}|{SECTION_END_PATTERN}"
    )
    matches = F.regexp_extract_all(
        page_xml.mask_sections("loose_xml"), F.lit(pattern), 0
    )
    tokens = materialize(
        partial_chunks.select(*CHUNK_KEY, matches.alias("marks"))
        .distinct()
        .select(*CHUNK_KEY, F.posexplode("marks").alias("nth", "mark"))
    )
    token = F.col("mark")
    is_tag = token.contains("page")
    section_boundary = F.when(
        ~is_tag, F.struct(*TAG_ORDER_COLS, token.startswith("<").alias("starts"))
    )
    is_quoted = (F.col("before.starts") & ~F.col("after.starts")).eqNullSafe(True)
    return (
        OrderedGroups.of(tokens, ["file_name"], TAG_ORDER_COLS)
        .with_greatest_before(section_boundary, "before")
        .with_least_after(section_boundary, "after")
        .result()
        .where(is_tag & ~is_quoted)
        .select(*CHUNK_KEY, "nth", token.startswith("</").cast("int").alias("closes"))
    )


def _find_multi_chunk_spans(partial_chunks: DataFrame) -> DataFrame:
    """Find the ``first`` and ``last`` chunk of each page whose closing tag is in a later chunk.

    Well-formed chunks have balanced tags, so only the few tags in the others' ``loose_xml`` matter.
    An opening tag is closed by the next tag at its nesting level. A file with many such tags is
    distributed across tasks.
    """
    is_closing = F.col("closes")
    tag_levels = (
        OrderedGroups.of(
            _extract_unquoted_page_tags(partial_chunks), ["file_name"], TAG_ORDER_COLS
        )
        .with_running_sum(1 - 2 * is_closing, "depth", total="unclosed")
        .result()
        .select(
            *CHUNK_KEY, "nth", "closes", (F.col("depth") + is_closing).alias("level")
        )
    )
    return (
        OrderedGroups.of(tag_levels, ["file_name", "level"], TAG_ORDER_COLS)
        .with_next(F.col("place"), "last")
        .result()
        .where(
            (F.col("nth") == 0) & (is_closing == 0) & (F.col("last") > F.col("place"))
        )
        .select("file_name", F.col("place").alias("first"), "last")
    )


def _join_chunks_to_spans(chunks: DataFrame, spans: DataFrame) -> DataFrame:
    """Range-join each chunk to the ``first`` and ``last`` bounds of every span that contains it."""
    chunk_keys = materialize(
        semi_join(chunks.select(CHUNK_KEY), spans, ["file_name"]).distinct()
    )
    numbered = OrderedGroups.of(chunk_keys, ["file_name"], ["place"]).with_row_number(
        "nth", "chunks"
    )
    bins = materialize(
        numbered.result().select(
            *CHUNK_KEY, F.floor(F.col("nth") / CHUNKS_PER_BIN).alias("bin")
        )
    )
    for bound in ("first", "last"):
        spans = spans.join(
            bins.toDF("file_name", bound, f"{bound}_bin"), ["file_name", bound]
        )
    return materialize(
        spans.withColumn("bin", F.explode(F.sequence("first_bin", "last_bin")))
        .join(bins, ["file_name", "bin"])
        .where(F.col("place").between(F.col("first"), F.col("last")))
        .select(*CHUNK_KEY, "first", "last")
    )


def _attach_chunk_text(chunks: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the key and ``text`` of the given materialized chunks.

    Text is not stored for a chunk that is exactly one well-formed page. If another page quotes or
    nests such a chunk, only the part file that contains it is rescanned.
    """
    chunks = materialize(
        chunks.groupBy(*CHUNK_KEY, "checksum").agg(F.max("text").alias("text"))
    )
    stored = chunks.dropna(subset="text").drop("checksum")
    missing = chunks.where(F.isnull("text"))
    missing = missing.select(
        *CHUNK_KEY, F.xxhash64("place.piece").alias("piece_id"), "checksum"
    )
    rescanned = texts.select(F.xxhash64("piece"), F.xxhash64("text"), "text").toDF(
        *FINGERPRINT_COLS, "text"
    )
    if (part_ids := collect_distinct_if_few(missing, "piece_id")) is not None:
        rescanned = rescanned.where(F.col("piece_id").isin(part_ids))
    recovered = semi_join(rescanned, missing, FINGERPRINT_COLS).dropDuplicates(
        FINGERPRINT_COLS
    )
    return stored.union(
        missing.join(recovered, FINGERPRINT_COLS).select(*CHUNK_KEY, "text")
    )


def _get_outermost_spans(parsed_spans: DataFrame) -> DataFrame:
    """Return the first chunk of each well-formed span that is not nested in another such span."""
    well_formed = parsed_spans.where(F.col("status") != "malformed").select(
        *CHUNK_KEY, "last"
    )
    return materialize(
        OrderedGroups.of(well_formed, ["file_name"], ["place"])
        .with_greatest_before(F.col("last"), "reached")
        .result()
        .where(F.isnull("reached") | (F.col("reached") < F.col("place")))
        .select(CHUNK_KEY)
    )


def _parsed_chunks(
    texts: DataFrame, number: Column, digest: PageTransform
) -> DataFrame:
    """Parse each chunk, apply the ``digest`` transform and materialize the result.

    Only chunks that may be part of a larger page retain their ``text``.
    """
    raw_xml = F.concat(F.lit(OPENING_TAG), "text")
    is_malformed = F.col("status") == "malformed"
    chunk_bytes = F.octet_length("text") + len(OPENING_TAG)
    chunks = texts.select(
        "file_name",
        F.struct("piece", "block", number.alias("number")).alias("place"),
        "text",
        F.xxhash64("text").alias("checksum"),
        F.struct(chunk_bytes.alias("own"), F.col("piece_bytes").alias("piece")).alias(
            "bytes"
        ),
        F.when(_closes_earlier_section(F.col("text")), raw_xml).alias("loose_xml"),
        raw_xml.alias("raw_xml"),
    )
    text_if_partial = F.when(is_malformed | F.isnotnull("loose_xml"), F.col("text"))
    parsed_chunks = materialize(
        digest(page_xml.parse_pages(chunks).withColumn("text", text_if_partial))
    )
    partial_xml = F.coalesce("loose_xml", F.when(is_malformed, F.col("raw_xml")))
    return parsed_chunks.withColumn("loose_xml", partial_xml)


def _summarize_file_parts(parsed_chunks: DataFrame) -> DataFrame:
    """Compute the ``has_spans`` and ``ends_in_tag`` flags for each part file.

    The text reader emits no empty trailing chunk. A part file truncated right after ``<page>`` is
    detected by its size instead, which is large enough for a tag after every one of its chunks.
    """
    is_extra_row = (~F.col("raw_xml").startswith(OPENING_TAG)).eqNullSafe(True)
    bytes_with_tags = F.sum(F.when(~is_extra_row, F.col("bytes.own")))
    by_part = coalesce_if_small(parsed_chunks).groupBy("file_name", "place.piece")
    return by_part.agg(
        F.bool_or(F.col("loose_xml").rlike(CLOSES_EARLIER_PAGE_PATTERN)).alias(
            "has_spans"
        ),
        (bytes_with_tags <= F.max("bytes.piece")).alias("ends_in_tag"),
    )


def _parse_chunks(texts: DataFrame, number: Column, digest: PageTransform) -> DataFrame:
    """Parse and materialize rows of ``file_name``, ``piece``, ``block`` and the ``text`` after a tag.

    ``number`` orders the chunks within a block. The first chunk in block 0 of a part file is its
    header, which precedes the first page. ``piece_bytes`` is the part file's text size, if known.
    """
    parsed_chunks = _parsed_chunks(texts, number, digest)
    file_parts = _summarize_file_parts(parsed_chunks)
    has_spans, ends_in_tag = file_parts.agg(
        F.bool_or("has_spans"), F.bool_or("ends_in_tag")
    ).first()
    # Safe to broadcast: one row per input file is smaller than Spark's own file listing.
    headers = F.broadcast(
        parsed_chunks.where(F.col("place.block") == 0)
        .groupBy("file_name", F.col("place.piece").alias("header_of"))
        .agg(F.min("place").alias("place"))
    )
    pages = parsed_chunks.drop("text", "checksum", "bytes").join(
        headers, CHUNK_KEY, "left_anti"
    )
    if has_spans:
        pages = _reassemble_split_pages(pages, parsed_chunks, headers, texts, digest)
    pages = pages.drop("place", "loose_xml")
    if ends_in_tag:
        trailing_tags = file_parts.where("ends_in_tag").select(
            "file_name", F.lit(OPENING_TAG).alias("raw_xml")
        )
        pages = pages.unionByName(
            materialize(digest(page_xml.parse_pages(trailing_tags)))
        )
    return pages


def _reassemble_split_pages(
    pages: DataFrame,
    parsed_chunks: DataFrame,
    headers: DataFrame,
    texts: DataFrame,
    digest: PageTransform,
) -> DataFrame:
    """Replace the chunks of each well-formed span in ``pages`` with the reassembled page."""
    partial_chunks = pages.dropna(subset="loose_xml")
    pages = pages.drop("loose_xml")
    span_chunks = _join_chunks_to_spans(
        parsed_chunks, materialize(_find_multi_chunk_spans(partial_chunks))
    )
    original_xml = F.concat(
        F.when(F.isnull("header_of"), OPENING_TAG).otherwise(""), "text"
    )
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("place", original_xml.alias("xml")))
    )
    concatenated = (
        _attach_chunk_text(semi_join(parsed_chunks, span_chunks, CHUNK_KEY), texts)
        .join(span_chunks, CHUNK_KEY)
        .join(headers, CHUNK_KEY, "left")
        .groupBy("file_name", F.col("first").alias("place"), "last")
        .agg(F.array_join(sorted_chunks["xml"], "").alias("raw_xml"))
    )
    parsed_spans = materialize(digest(page_xml.parse_pages(concatenated)))
    outermost = _get_outermost_spans(parsed_spans)
    replaced_chunks = span_chunks.join(
        outermost.toDF("file_name", "first"), ["file_name", "first"]
    )
    reassembled = parsed_spans.join(outermost, CHUNK_KEY, "left_semi").drop("last")
    return pages.join(materialize(replaced_chunks), CHUNK_KEY, "left_anti").unionByName(
        reassembled
    )


def _select_chunk_columns(raw_df: DataFrame) -> DataFrame:
    is_uncompressed = ~F.col("_metadata.file_name").rlike(COMPRESSED_FILE_PATTERN)
    return raw_df.select(
        source_file_name().alias("file_name"),
        F.col("_metadata.file_path").alias("piece"),
        F.when(is_uncompressed, F.col("_metadata.file_size")).alias("piece_bytes"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("text"),
    )


def parse_chunk_batch(
    texts: DataFrame, digest: PageTransform = _identity_transform
) -> DataFrame:
    """Parse one micro-batch from ``read_chunk_stream`` into the schema of ``read_pages``."""
    return _parse_chunks(texts, F.monotonically_increasing_id(), digest)


def read_pages(
    spark: SparkSession,
    path: str | Sequence[str],
    digest: PageTransform = _identity_transform,
) -> DataFrame:
    """Read a file, a directory or a list of either into ``parse_pages`` rows with ``file_name``.

    The files are read once and the result is materialized in scratch space; pass a ``digest``
    transform to avoid storing the full text. Uncompressed and bzip2 files are split across tasks.
    A gzip file is not splittable and is read by a single task.
    """
    return parse_chunk_batch(
        _select_chunk_columns(spark.read.options(**TEXT_READ_OPTIONS).text(path)),
        digest,
    )


def read_chunk_stream(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream unparsed chunks from the dump files that arrive in a directory."""
    reader = spark.readStream.options(
        **TEXT_READ_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    return _select_chunk_columns(reader.text(folder))


def parse_fragments(
    fragments: DataFrame, digest: PageTransform = _identity_transform
) -> DataFrame:
    """Parse a table of file fragments into the schema of ``read_pages``."""
    texts = F.posexplode(F.split("raw_xml", OPENING_TAG)).alias("number", "text")
    chunks = split_at_page_boundaries(fragments).select(
        "file_name", F.col("start").alias("piece"), F.lit(1).alias("block"), texts
    )
    chunks = chunks.where(F.col("number") > 0).withColumn(
        "piece_bytes", F.lit(None).cast("long")
    )
    return _parse_chunks(chunks, F.col("number"), digest)


def list_dump_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each dump's ``file_name`` and the ``paths`` of its part files, without opening them."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    escaped_path = F.regexp_replace("path", GLOB_CHAR_PATTERN, r"\\$0")
    by_file = listing.groupBy(source_file_name().alias("file_name"))
    return by_file.agg(F.collect_list(escaped_path).alias("paths"))


def valid_pages(pages: DataFrame) -> DataFrame:
    """Return the pages that were parsed successfully."""
    return pages.where(F.col("status") == "valid").drop("status", "raw_xml")


def damaged_pages(pages: DataFrame) -> DataFrame:
    """Return the file name, failure status and raw XML of each invalid page."""
    return pages.where(F.col("status") != "valid").select(
        "file_name", "status", "raw_xml"
    )
