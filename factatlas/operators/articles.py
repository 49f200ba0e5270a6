"""Flatten and deduplicate pages, and filter them to the articles that match a profile.

*Flat pages* are rows with at least ``page_id``, ``title`` and ``wikitext``. *Articles* are flat
pages with a non-null title and text.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factatlas.limits import FULL_SHUFFLE_BYTES
from factatlas.profiles import COUNTRY, Profile
from factatlas.skew.copies import deduplicate_wide_rows
from factatlas.sources.tables import estimate_size_bytes

# Reasons a page can fail to match a profile, in evaluation order.
REJECTION_REASONS = ("incomplete", "excluded_title", "no_marker")


def flatten_pages(pages: DataFrame) -> DataFrame:
    """Flatten nested dump pages to the schema returned by ``read_pages``."""
    return pages.select(
        F.col("id").alias("page_id"),
        "title",
        "ns",
        F.col("redirect._title").alias("redirect_title"),
        F.col("revision.id").alias("revision_id"),
        F.col("revision.timestamp").alias("edited_at"),
        F.col("revision.text._value").alias("wikitext"),
    )


def drop_duplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate by ``page_id``. Cheapest after dropping the text, which avoids shuffling it."""
    return pages.dropDuplicates(["page_id"])


def drop_duplicate_pages_with_text(pages: DataFrame) -> DataFrame:
    """Deduplicate a page scan whose text is still needed, shuffling only duplicate candidates."""
    return deduplicate_wide_rows(pages, "page_id")


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate a page scan of any size, using a full shuffle when that is cheaper."""
    is_small = estimate_size_bytes(pages) <= FULL_SHUFFLE_BYTES.of(pages.sparkSession)
    return (
        drop_duplicate_pages(pages)
        if is_small
        else drop_duplicate_pages_with_text(pages)
    )


def _is_complete() -> Column:
    return F.isnotnull("title") & F.isnotnull("wikitext")


def _has_excluded_title(words: Sequence[str]) -> Column:
    return (
        F.lower("title").rlike("|".join(map(re.escape, words)))
        if words
        else F.lit(False)
    )


def _has_marker(marker: str) -> Column:
    return F.col("wikitext").contains(marker)


def drop_incomplete(pages: DataFrame) -> DataFrame:
    """Drop flat pages with a null title or text."""
    return pages.where(_is_complete())


def select_articles(pages: DataFrame) -> DataFrame:
    """Select the articles from nested dump pages."""
    return drop_incomplete(flatten_pages(pages)).select("page_id", "title", "wikitext")


def exclude_titles(
    articles: DataFrame, words: Sequence[str] = COUNTRY.excluded_title_words
) -> DataFrame:
    """Drop articles whose lowercased title contains any of the words as a substring."""
    return articles.where(~_has_excluded_title(words))


def require_marker(articles: DataFrame, marker: str = COUNTRY.marker) -> DataFrame:
    """Keep articles whose raw text contains the marker anywhere, including in comments."""
    return articles.where(_has_marker(marker))


def filter_by_profile(pages: DataFrame, profile: Profile = COUNTRY) -> DataFrame:
    """Return the flat pages that match the profile."""
    candidates = exclude_titles(drop_incomplete(pages), profile.excluded_title_words)
    return require_marker(candidates, profile.marker)


def verdict(profile: Profile = COUNTRY) -> Column:
    """Return ``kept`` if a page passes ``filter_by_profile``, else its first rejection reason."""
    return (
        F.when(~_is_complete(), "incomplete")
        .when(_has_excluded_title(profile.excluded_title_words), "excluded_title")
        .when(~_has_marker(profile.marker), "no_marker")
        .otherwise("kept")
    )


def matches_profile(profile: Profile = COUNTRY) -> Column:
    """Return whether a flat page matches the profile; never null."""
    return verdict(profile) == "kept"


def explain_verdicts(pages: DataFrame, profile: Profile = COUNTRY) -> DataFrame:
    """Return each flat page's verdict, first excluded title word and marker check result."""
    title = F.lower("title")
    word_matches = [
        F.when(title.contains(word), word) for word in profile.excluded_title_words
    ]
    return pages.select(
        "page_id",
        "title",
        verdict(profile).alias("verdict"),
        F.coalesce(*word_matches, F.lit(None).cast("string")).alias("excluded_by"),
        F.coalesce(_has_marker(profile.marker), F.lit(False)).alias("has_marker"),
    )
