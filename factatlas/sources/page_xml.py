"""Parse individual page elements of an XML dump using an explicit schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factatlas.functions.columns import with_optimizer_barrier, let, running_sums

OPENING_TAG = "<page>"
CLOSING_TAG_PATTERN = r"</page\s*>"
PAGE_TAG_PATTERN = rf"<page(?:\s[^<>]*+)?(?<!/)>|{CLOSING_TAG_PATTERN}"

# CDATA sections, comments and processing instructions, inside which tags are literal text.
SECTION_START_PATTERN = r"<!\[CDATA\[|<!--|<\?"
SECTION_END_PATTERN = r"\]\]>|-->|\?>"
SECTION_PATTERN = r"(?s)<!\[CDATA\[.*?\]\]>|<!--.*?-->|<\?.*?\?>"

# Read every value as a string and cast later, so an invalid number nulls only that field.
PAGE_XML_SCHEMA = """
    title STRING, ns STRING, id STRING, redirect STRUCT<_title STRING>,
    revision STRUCT<id STRING, timestamp STRING, text STRING>, _damage STRING
"""
XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_damage",
    "ignoreSurroundingSpaces": "false",
}

TIMESTAMP_PATTERN = r"^\s*(\d{4}-\d\d-\d\d[T ][\d:.]+)(Z|[+-][\d:]+)?\s*$"


def _blank_to_null(column: str) -> Column:
    return F.when(F.col(column).rlike(r"\S"), F.col(column))


def _parse_timestamp(column: str) -> Column:
    """Parse an ISO 8601 timestamp, defaulting to UTC regardless of the session time zone."""
    local_time, zone = (
        F.regexp_extract(column, TIMESTAMP_PATTERN, group) for group in (1, 2)
    )
    return F.concat(local_time, F.when(zone == "", "Z").otherwise(zone)).try_cast(
        "timestamp"
    )


def mask_sections(xml: Column | str) -> Column:
    """Replace each section with ``<!>``. An unterminated one also keeps its opening delimiter."""
    return F.regexp_replace(
        xml, f"{SECTION_PATTERN}|({SECTION_START_PATTERN}).*", "<!>$1"
    )


def _extract_trailing_content(xml: Column) -> Column:
    """Return the text after a well-formed page, or null if it is only whitespace or the footer."""

    def get_text_after_page(masked_xml: Column) -> Column:
        tags = F.regexp_extract_all(masked_xml, F.lit(PAGE_TAG_PATTERN), 0)
        depth_deltas = F.transform(
            tags, lambda tag: F.when(tag.startswith("</"), -1).otherwise(1)
        )
        num_page_tags = F.array_position(running_sums(depth_deltas), 0).cast("int")
        return F.get(
            F.split(masked_xml, PAGE_TAG_PATTERN, num_page_tags + 1), num_page_tags
        )

    def null_if_ignorable(text: Column) -> Column:
        return F.when(~text.rlike(r"\A(?:\s|</mediawiki>)*+\z"), text)

    # Fast path: nearly every page ends with its only closing tag, which is cheap to check.
    ends_at_closing_tag = F.get(F.split(xml, CLOSING_TAG_PATTERN, 2), 1).rlike(
        r"\A\s*+\z"
    )
    return F.when(
        ~ends_at_closing_tag,
        let(let(mask_sections(xml), get_text_after_page), null_if_ignorable),
    )


def parse_pages(raw_pages: DataFrame) -> DataFrame:
    """Parse the page element at the start of ``raw_xml`` into typed columns, keeping other columns.

    ``status`` is ``valid``, ``malformed`` or ``bad_id``. Valid rows populate the page columns;
    invalid rows keep their ``raw_xml`` instead, so they can be quarantined. Trailing content after
    a well-formed element produces a second, malformed row.
    """
    page_cols = {
        "page_id": F.col("page.id").try_cast("long"),
        "title": _blank_to_null("page.title"),
        "ns": F.col("page.ns").try_cast("int"),
        "redirect_title": _blank_to_null("page.redirect._title"),
        "revision_id": F.col("page.revision.id").try_cast("long"),
        "edited_at": _parse_timestamp("page.revision.timestamp"),
        "wikitext": _blank_to_null("page.revision.text"),
    }
    xml = F.col("raw_xml")
    is_valid = F.col("status") == "valid"
    is_well_formed = F.isnotnull("page") & F.isnull("page._damage")
    id_status = F.when(page_cols["page_id"].isNull(), "bad_id").otherwise("valid")

    def make_result(status: Column, text: Column) -> Column:
        return F.struct(status.alias("status"), text.alias("xml"))

    results = F.array(
        make_result(F.when(is_well_formed, id_status).otherwise("malformed"), xml),
        make_result(
            F.lit("malformed"), F.when(is_well_formed, _extract_trailing_content(xml))
        ),
    )
    return (
        raw_pages.withColumn(
            "page",
            with_optimizer_barrier(F.from_xml(xml, PAGE_XML_SCHEMA, XML_OPTIONS)),
        )
        .select(
            "*",
            F.inline_outer(F.filter(results, lambda result: result["xml"].isNotNull())),
        )
        .select(
            *(column for column in raw_pages.columns if column != "raw_xml"),
            "status",
            *(F.when(is_valid, value).alias(name) for name, value in page_cols.items()),
            F.when(~is_valid, F.col("xml")).alias("raw_xml"),
        )
    )
