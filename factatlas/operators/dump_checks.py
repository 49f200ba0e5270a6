"""Integrity checks for dump files delivered as numbered fragments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factatlas.sources.dumps import parse_fragments
from factatlas.sources.workspace import materialize


def _count_by_file_and_page(fragments: DataFrame) -> DataFrame:
    """Return counts per file and page id. Anything other than a valid page has a null id."""
    xml, seq = F.col("raw_xml"), F.col("seq")
    fragment_counts = fragments.groupBy("file_name").agg(
        F.max("seq").alias("last_seq"),
        F.count_distinct(F.when(xml.isNotNull() & (seq >= 0), seq)).alias("present"),
        F.count_if(xml.contains("<mediawiki")).alias("headers"),
        F.count_if(xml.contains("</mediawiki>")).alias("footers"),
    )
    page_counts = (
        parse_fragments(fragments, lambda pages: pages.drop("wikitext"))
        .groupBy("file_name", "page_id")
        .agg(
            F.count("page_id").alias("valid"),
            F.count_if(F.isnull("page_id")).alias("damaged"),
        )
    )
    return fragment_counts.unionByName(page_counts, allowMissingColumns=True).fillna(
        0, ["valid", "damaged"]
    )


def dump_file_report(fragments: DataFrame) -> DataFrame:
    """Validate dump files given as fragment rows of ``file_name``, ``seq`` and ``raw_xml``.

    A file is ``sound`` if it has a header, a footer, no missing fragments and no damaged pages.
    """
    counts = materialize(_count_by_file_and_page(fragments))
    # Counting unique pages instead of duplicates avoids joining back on a potentially skewed id.
    unique_pages = (
        counts.where(F.isnotnull("page_id"))
        .groupBy("page_id")
        .agg(F.min("file_name").alias("file_name"), F.sum("valid").alias("unique"))
        .where(F.col("unique") == 1)
    )
    expected_fragments = F.greatest(F.max("last_seq"), F.lit(-1)) + 1
    is_complete = (
        F.col("has_header") & F.col("has_footer") & (F.col("missing_fragments") == 0)
    )
    return (
        counts.unionByName(unique_pages, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            (expected_fragments - F.sum("present")).alias("missing_fragments"),
            (F.sum("headers") > 0).alias("has_header"),
            (F.sum("footers") > 0).alias("has_footer"),
            F.sum("valid").alias("valid_pages"),
            F.sum("damaged").alias("damaged_pages"),
            (F.sum("valid") - F.count("unique")).alias("repeated_pages"),
            F.min("page_id").alias("min_page_id"),
            F.max("page_id").alias("max_page_id"),
        )
        .withColumn("sound", is_complete & (F.col("damaged_pages") == 0))
    )
