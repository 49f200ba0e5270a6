"""Build search documents: rows with a unique ``doc_id`` and one text column per field."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factatlas.functions.markup import preprocess_text
from factatlas.functions.text import rendered
from factatlas.operators.records import first_per_title
from factatlas.schemas import FACTS

DEFAULT_FIELD = "content"
COUNTRY_FIELDS = ("country_name", *FACTS, DEFAULT_FIELD)


def add_content(records: DataFrame) -> DataFrame:
    """Render the facts as text and concatenate them into ``content``, excluding the title."""
    content = F.array_join(F.array_remove(F.array(*FACTS), ""), " ")
    rendered_records = records.withColumns({fact: rendered(fact) for fact in FACTS})
    return rendered_records.withColumn(DEFAULT_FIELD, content)


def to_documents(records: DataFrame) -> DataFrame:
    """Convert records to documents with the nine ``COUNTRY_FIELDS``, preserving other columns."""
    return add_content(
        records.withColumnsRenamed({"page_id": "doc_id", "title": "country_name"})
    )


def country_documents(records: DataFrame) -> DataFrame:
    """Build one document per title from that title's first record."""
    return to_documents(first_per_title(records.select("page_id", "title", *FACTS)))


def article_documents(articles: DataFrame) -> DataFrame:
    """Convert deduplicated articles to documents with a stored ``title`` and preprocessed text."""
    return articles.select(
        F.col("page_id").alias("doc_id"),
        "title",
        preprocess_text("wikitext").alias(DEFAULT_FIELD),
    )


def to_fields(docs: DataFrame, fields: Sequence[str] = COUNTRY_FIELDS) -> DataFrame:
    """Unpivot documents to one row of ``doc_id``, ``field`` and ``value`` per non-null field."""
    return docs.unpivot("doc_id", list(fields), "field", "value").where(
        F.isnotnull("value")
    )
