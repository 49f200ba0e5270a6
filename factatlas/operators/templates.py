"""Expand template calls using the template pages in the dump.

Each pass expands one level of calls in all unfinished pages: the innermost calls are exploded into
rows, joined to their templates, and aggregated back into replacements. There is no depth limit.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factatlas.functions import markup, transclusion
from factatlas.functions.columns import with_optimizer_barrier
from factatlas.functions.values import NOISE_TEMPLATE
from factatlas.limits import INSERTED_CHARS
from factatlas.operators import articles as article_steps
from factatlas.operators.extraction import extract_records, extract_page_records
from factatlas.operators.links import TEMPLATE_PREFIX
from factatlas.operators.records import first_per_title
from factatlas.profiles import COUNTRY
from factatlas.schemas import FACTS
from factatlas.skew.joins import broadcast_if_small, lookup_join, semi_join
from factatlas.sources.workspace import materialize

NOT_TRANSCLUDED_PATTERN = (
    r"(?s)<!--.*?(?:-->|\z)|<noinclude>.*?(?:</noinclude>|\z)|</?includeonly>"
)
ONLYINCLUDE_PATTERN = r"(?s)<onlyinclude>(.*?)(?:</onlyinclude>|\z)"
FORMATNUM_PATTERN = r"(?i)\Aformatnum:"
TEMPLATE_TITLE_PATTERN = rf"(?s)^{TEMPLATE_PREFIX}(.+)"

# Outcomes in increasing severity: at most unknown templates remain, a parser function such as
# "#if" remains, a template is recursive, or the page would exceed INSERTED_CHARS.
EXPANSION_OUTCOMES = ("complete", "unevaluated", "loop", "too_large")
COMPLETE, UNEVALUATED, LOOP, TOO_LARGE = range(len(EXPANSION_OUTCOMES))


def _extract_template_names(text: str) -> Column:
    return F.array_distinct(
        F.transform(markup.extract_template_names(text), markup.page_name)
    )


def _get_template_definitions(articles: DataFrame, excluded_template: str) -> DataFrame:
    """Return the ``name``, marked ``body`` and ``redirect`` of each template to expand."""
    is_noise = F.concat(F.lit("{{"), "name").rlike(NOISE_TEMPLATE)
    onlyinclude_text = F.array_join(
        F.regexp_extract_all("wikitext", F.lit(ONLYINCLUDE_PATTERN)), ""
    )
    text = F.coalesce(
        F.when(F.col("wikitext").contains("<onlyinclude>"), onlyinclude_text),
        "wikitext",
    )
    return materialize(
        first_per_title(articles.where(F.col("title").rlike(TEMPLATE_TITLE_PATTERN)))
        .select(
            F.regexp_extract("title", TEMPLATE_TITLE_PATTERN, 1).alias("name"),
            transclusion.marked(
                F.regexp_replace(text, NOT_TRANSCLUDED_PATTERN, "")
            ).alias("body"),
            F.regexp_extract("redirect_title", TEMPLATE_TITLE_PATTERN, 1).alias(
                "redirect"
            ),
        )
        .where((F.col("name") != excluded_template) & ~is_noise)
    )


def _find_calling_pages(articles: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return the ``page_id`` of each article that calls a template in ``definitions``."""
    calls = articles.select(
        "page_id", F.explode(_extract_template_names("wikitext")).alias("name")
    )
    matched_calls = lookup_join(
        materialize(calls), definitions.select("name"), ["name"], "page_id"
    )
    return materialize(matched_calls.select("page_id").distinct())


class _ExpansionPass:
    """Expands one level of template calls in pages with a marked ``text`` column.

    Each page tracks its expanded ``calls``, ``inserted`` characters and most severe outcome
    (``trouble``). Each call gets an equal ``share`` of the page's remaining size budget, so a page
    cannot exceed the limit before its total is known. Larger calls are deferred to a later pass.
    Unless the page is too large, at least one of its calls fits within its share.

    The column expressions are large, so they are built once and reused across passes.
    """

    def __init__(self, definitions: DataFrame):
        self.definitions = definitions
        max_chars = INSERTED_CHARS.of(definitions.sparkSession)
        self.share = (max_chars - F.col("inserted")) / F.size(
            transclusion.extract_innermost_calls("text")
        )
        self.innermost = F.posexplode(transclusion.extract_innermost_calls("text"))
        self.parsed = with_optimizer_barrier(transclusion.parse_call(F.col("content")))
        self.name = markup.page_name(F.col("call.written"))
        self.effects = self._effects()
        within_limit = F.col("inserted") + F.col("waiting") <= max_chars
        self.result = [
            F.when(within_limit, F.col("trouble"))
            .otherwise(TOO_LARGE)
            .alias("trouble"),
            F.when(
                within_limit,
                transclusion.replace_innermost_calls("text", "replacements"),
            ).alias("text"),
        ]

    @staticmethod
    def _effects() -> list[Column]:
        """Build the columns for a call's page counter increments, outcome and ``replacement``."""
        call = F.col("call")
        name = F.col("name")
        body = F.col("body")
        is_loop = F.array_contains(call["callers"], name)
        is_expandable = body.isNotNull() & ~is_loop
        is_redirect = is_expandable & (F.col("redirect") != "")
        size = F.when(
            is_expandable, transclusion.estimate_expanded_size(body, call)
        ).otherwise(0)
        is_deferred = size > F.col("share")
        outcome = (
            F.when(is_loop, LOOP)
            .when(name.startswith("#"), UNEVALUATED)
            .otherwise(COMPLETE)
        )
        replacement = (
            F.when(is_deferred, transclusion.defer_call(F.col("content")))
            .when(
                name.rlike(FORMATNUM_PATTERN),
                F.regexp_replace(name, FORMATNUM_PATTERN, ""),
            )
            .when(
                is_redirect, transclusion.redirect_call(call, name, F.col("redirect"))
            )
            .when(is_expandable, transclusion.inserted(body, call, name))
            .otherwise(transclusion.render_call_verbatim(call))
        )
        return [
            (is_expandable & ~is_deferred).cast("long").alias("calls"),
            F.when(is_deferred, 0).otherwise(size).alias("inserted"),
            F.when(is_deferred, size).otherwise(0).alias("waiting"),
            outcome.alias("trouble"),
            F.struct("place", replacement.alias("text")).alias("replacement"),
        ]

    def apply(self, pages: DataFrame) -> DataFrame:
        """Replace each page's innermost calls. Pages over the size limit get a null ``text``."""
        calls = (
            pages.withColumn("share", self.share)
            .select("page_id", "share", self.innermost.alias("place", "content"))
            .withColumn("call", self.parsed)
            .withColumn("name", self.name)
        )
        return (
            lookup_join(calls, self.definitions, ["name"], "page_id", "left")
            .select("page_id", *self.effects)
            .unionByName(pages, allowMissingColumns=True)
            .groupBy("page_id")
            .agg(
                *(
                    F.sum(counter).alias(counter)
                    for counter in ("calls", "inserted", "waiting")
                ),
                F.max("trouble").alias("trouble"),
                F.max("text").alias("text"),
                F.sort_array(F.collect_list("replacement"))["text"].alias(
                    "replacements"
                ),
            )
            .select("page_id", "calls", "inserted", *self.result)
        )


def _run_expansion_passes(articles: DataFrame, definitions: DataFrame) -> DataFrame:
    """Fully expand deduplicated articles into ``page_id``, ``text``, ``calls`` and ``trouble``."""
    text = transclusion.apply_parameter_defaults(
        transclusion.marked(F.col("wikitext"))
    ).alias("text")
    zero = F.lit(0).cast("long")
    pages = materialize(articles.select("page_id", text)).withColumns(
        {"calls": zero, "inserted": zero, "trouble": F.lit(COMPLETE)}
    )
    has_calls = F.coalesce(transclusion.has_calls("text"), F.lit(False))
    expansion_pass = _ExpansionPass(definitions)
    finished = [pages.where(~has_calls)]
    while not pages.where(has_calls).isEmpty():
        pages = materialize(expansion_pass.apply(pages.where(has_calls)))
        finished.append(pages.where(~has_calls))
    return reduce(DataFrame.unionByName, finished)


def expand_templates(
    articles: DataFrame, pages: DataFrame, excluded_template: str = COUNTRY.marker
) -> DataFrame:
    """Expand templates in articles, adding a ``calls`` count and one of ``EXPANSION_OUTCOMES``.

    Template definitions come from the flat ``pages``. Articles that call none are not shuffled.
    The ``excluded_template`` infobox, templates handled by value cleaning, unknown templates and
    recursive calls are left unexpanded. Pages over the size limit keep their original text.
    """
    definitions = _get_template_definitions(
        article_steps.drop_incomplete(pages), excluded_template
    )
    articles = articles.select("page_id", "title", "wikitext")
    caller_ids = _find_calling_pages(articles, definitions)
    with_calls = materialize(
        article_steps.drop_duplicate_pages(semi_join(articles, caller_ids, ["page_id"]))
    )
    expanded = with_calls.join(
        _run_expansion_passes(with_calls, definitions), "page_id"
    )
    unchanged = articles.join(
        broadcast_if_small(caller_ids), "page_id", "left_anti"
    ).withColumn(
        "trouble",
        F.when(F.col("wikitext").rlike(r"\{\{\s*#"), UNEVALUATED).otherwise(COMPLETE),
    )
    return expanded.unionByName(unchanged, allowMissingColumns=True).select(
        "page_id",
        "title",
        F.coalesce("text", "wikitext").alias("wikitext"),
        F.when(F.isnotnull("text"), F.col("calls")).otherwise(0).alias("calls"),
        F.get(F.lit(list(EXPANSION_OUTCOMES)), "trouble").alias("outcome"),
    )


def extract_expanded_records(pages: DataFrame) -> DataFrame:
    """Extract country records from expanded text, with the number of facts gained per page.

    A page whose expansion would be ``too_large`` may or may not be a country. It is always included
    for investigation, with that ``outcome`` and the facts from its unexpanded text.
    """
    candidates = article_steps.exclude_titles(article_steps.drop_incomplete(pages))
    # Materialize so that the marker filter and the extraction do not each recompute the expansion.
    expanded = materialize(expand_templates(candidates, pages))
    is_included = F.col("wikitext").contains(COUNTRY.marker) | (
        F.col("outcome") == "too_large"
    )
    unexpanded = article_steps.drop_duplicate_pages(extract_page_records(pages))
    new_fact_flags = (
        (F.isnotnull(fact) & F.isnull(f"before.{fact}")).cast("int") for fact in FACTS
    )
    return (
        article_steps.drop_duplicate_pages(extract_records(expanded.where(is_included)))
        .join(
            unexpanded.select("page_id", F.struct(*FACTS).alias("before")),
            "page_id",
            "left",
        )
        .select(
            "page_id",
            "title",
            F.col("calls").alias("calls_expanded"),
            "outcome",
            (F.isnull("before") & (F.col("calls") > 0)).alias("found_by_expansion"),
            sum(new_fact_flags).alias("facts_gained"),
            *FACTS,
        )
    )
