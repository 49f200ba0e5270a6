"""URL filtering with allow and block rules, falling back to a word-based classifier.

Hostnames often concatenate words, as in ``freecasinobets``. The Viterbi algorithm segments each run
of letters into its most likely words under a unigram model, and multinomial naive Bayes scores the
host and path words. Both models are applied as joins, so neither vocabulary has to fit in memory.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factatlas.llm.tables import text_or_empty
from factatlas.skew.hot_keys import HotKeys
from factatlas.sources.workspace import materialize, scratch_scope

ALLOW, BLOCK = "allow", "block"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_CASE = "abcdefghijklmnopqrstuvwxyz"

# A run of letters. Runs longer than the maximum DNS label length are split into several matches.
NAME_PATTERN = r"\p{L}{1,63}"
# Per-letter log-probability penalty (natural log) for out-of-vocabulary words.
UNKNOWN_LETTER_COST = 2.3
# Laplace smoothing count that naive Bayes adds to every word in both classes.
SMOOTHING = 1.0
# Rules are broadcast only if both their total size and their count per host are within limits.
BROADCAST_RULE_BYTES = 4 << 20
BROADCAST_RULES_PER_HOST = 64


class UrlRule(NamedTuple):
    """An allow or block rule for a lowercase host, its subdomains and a ``path`` prefix."""

    verdict: str
    host: str
    path: str = ""


def split_urls(pages: DataFrame) -> DataFrame:
    """Parse each ``url`` and return ``page_id``, the ASCII-lowercased ``host`` and ``path``.

    Host and path are empty if the URL does not contain ``://``.
    """
    host, path = (
        F.regexp_extract(text_or_empty("url"), "://([^/?#]*)([^?#]*)", n)
        for n in (1, 2)
    )
    return pages.select(
        "page_id",
        F.translate(host, UPPER_CASE, LOWER_CASE).alias("host"),
        path.alias("path"),
    )


def _match_rules_by_prefix_join(urls: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Join URLs to their matching rules on ``domain`` and path prefix, for any number of rules.

    Each path is truncated to every prefix length that occurs in its domain's rules, and the
    prefixes are used as equi-join keys. A URL is therefore never paired with a non-matching rule.
    """
    rules_df = materialize(
        rules_df.groupBy("domain", "start").agg(F.max("verdict").alias("verdict"))
    )
    prefix_lengths = rules_df.groupBy("domain").agg(
        F.collect_set(F.length("start")).alias("lengths")
    )
    valid_lengths = F.filter("lengths", lambda length: length <= F.length("path"))
    prefixes = materialize(
        _skew_safe_left_join(urls, materialize(prefix_lengths), ["domain"], "page_id")
        .withColumn("length", F.explode(valid_lengths))
        .select(
            "page_id", "host", "path", "domain", F.left("path", "length").alias("start")
        )
    )
    return _skew_safe_left_join(
        prefixes, rules_df, ["domain", "start"], "page_id"
    ).dropna(subset="verdict")


def apply_rules(urls: DataFrame, rules: Sequence[UrlRule] | DataFrame) -> DataFrame:
    """Return the distinct parsed URLs with their longest matching ``rule`` and its ``verdict``.

    Both are null if no rule matches. ``covers_host`` indicates whether the rule applies to all
    paths. Block takes precedence over allow between rules of equal length. A rules DataFrame has
    the columns of ``UrlRule`` and can be any size; a null path matches all paths, and rules with a
    null host are ignored.
    """
    if not isinstance(rules, DataFrame):
        rules = urls.sparkSession.createDataFrame(
            rules, "verdict STRING, host STRING, path STRING"
        )
    rules_df = rules.dropna(subset="host").select(
        "verdict", "host", text_or_empty("path")
    )
    rules_df = rules_df.toDF("verdict", "domain", "start")
    rule = F.concat("domain", "start")
    is_valid_verdict = F.col("verdict").isin(ALLOW, BLOCK).eqNullSafe(True)
    num_labels = F.size(F.split("domain", r"\."))
    num_invalid, total_bytes, max_per_host, max_labels = (
        rules_df.groupBy("domain")
        .agg(F.count_if(~is_valid_verdict), F.sum(F.octet_length(rule)), F.count("*"))
        .toDF("domain", "unknown", "bytes", "rules")
        .agg(F.sum("unknown"), F.sum("bytes"), F.max("rules"), F.max(num_labels))
        .first()
    )
    if num_invalid:
        raise ValueError(f"A rule's verdict is {ALLOW!r} or {BLOCK!r}.")
    host_suffixes = F.array(
        *(F.substring_index("host", ".", -n - 1) for n in range(max_labels or 1))
    )
    if (total_bytes or 0) <= BROADCAST_RULE_BYTES and (
        max_per_host or 0
    ) <= BROADCAST_RULES_PER_HOST:
        join_condition = (F.col("suffix") == F.col("domain")) & F.startswith(
            "path", "start"
        )
        joined = urls.withColumn("suffix", F.explode(host_suffixes))
        joined = joined.join(F.broadcast(rules_df), join_condition, "left")
    else:
        by_domain = urls.withColumn(
            "domain", F.explode(F.array_distinct(host_suffixes))
        )
        joined = _match_rules_by_prefix_join(by_domain, rules_df).unionByName(
            urls, allowMissingColumns=True
        )
    covers_host = F.col("start").isin("", "/").alias("covers_host")
    longest_match = F.max(
        F.struct(F.length(rule), "verdict", rule.alias("rule"), covers_host)
    )
    return (
        joined.groupBy("page_id", "host", "path")
        .agg(longest_match.alias("best"))
        .select(
            "page_id", "host", "path", "best.rule", "best.verdict", "best.covers_host"
        )
    )


def _extract_names(text: Column | str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(NAME_PATTERN), 0)


def count_words(texts: DataFrame) -> DataFrame:
    """Build the unigram model: the ``count`` of each lowercased ``word`` in the ``text`` column."""
    words = texts.select(F.explode_outer(_extract_names("text")).alias("word"))
    return words.dropna().groupBy("word").count()


def _skew_safe_left_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], id_col: str
) -> DataFrame:
    return HotKeys.by_share(rows, on).join(rows, table, id_col, how="left")


def _viterbi_path(edges_col: str, length: Column) -> Column:
    """Return the words on the lowest-cost path through the lattice, using the Viterbi algorithm.

    The best path to each position extends the best path to an earlier position by one edge.
    """

    def append_best_path(best_paths: Column, end: Column) -> Column:
        def extend_path(edge: Column) -> Column:
            prefix = best_paths[edge["start"]]
            words = F.array_append(prefix["words"], edge["word"])
            return F.struct(
                (prefix["cost"] + edge["cost"]).alias("cost"), words.alias("words")
            )

        incoming_edges = F.filter(edges_col, lambda edge: edge["end"] == end)
        return F.array_append(
            best_paths, F.array_min(F.transform(incoming_edges, extend_path))
        )

    empty_path = F.struct(
        F.lit(0.0).alias("cost"), F.array().cast("ARRAY<STRING>").alias("words")
    )
    return F.aggregate(
        F.sequence(F.lit(1), length), F.array(empty_path), append_best_path
    )[length]["words"]


def segment_names(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Segment each distinct, non-empty ``name`` into its most likely ``words``."""
    lattice = (
        names.withColumn("start", F.explode(F.sequence(F.lit(0), F.length("name") - 1)))
        .withColumn("end", F.explode(F.sequence(F.col("start") + 1, F.length("name"))))
        .withColumn(
            "word",
            F.substring("name", F.col("start") + 1, F.col("end") - F.col("start")),
        )
    )
    log_total = word_counts.agg(F.log(F.zeroifnull(F.sum("count")) + 2)).scalar()
    cost = log_total + F.coalesce(
        -F.log("count"), UNKNOWN_LETTER_COST * F.length("word")
    )
    return (
        _skew_safe_left_join(lattice, word_counts, ["word"], "name")
        .withColumn("cost", cost)
        .groupBy("name")
        .agg(F.collect_list(F.struct("start", "end", "word", "cost")).alias("edges"))
        .select("name", _viterbi_path("edges", F.length("name")).alias("words"))
    )


def _compute_word_weights(tokens: DataFrame) -> DataFrame:
    """Compute the log-likelihood ratio of blocked to allowed for each ``field`` and ``word``."""
    counts = materialize(
        tokens.groupBy("field", "word")
        .agg(*(F.sum(verdict).alias(verdict) for verdict in (BLOCK, ALLOW)))
        .where(F.col(BLOCK) + F.col(ALLOW) > 0)
    )
    blocked, allowed = (F.col(verdict) + SMOOTHING for verdict in (BLOCK, ALLOW))
    class_ratio = counts.agg(F.sum(blocked) / F.sum(allowed)).scalar()
    return counts.select(
        "field", "word", F.log(blocked / allowed / class_ratio).alias("weight")
    )


def _count_sections_with_verdict(verdict: str) -> Column:
    """Count distinct sections with ``verdict``. Page counts would let one large site dominate."""
    return F.count_distinct(F.when(F.col("verdict") == verdict, F.col("section")))


def _with_block_score(urls: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Train naive Bayes on the URLs that have a ``verdict`` and add ``block_score`` to all URLs.

    Also adds ``is_suspect``, which is true if the host's words have a positive total weight.
    """
    names_by_field = F.create_map(
        F.lit("host"), _extract_names("host"), F.lit("path"), _extract_names("path")
    )
    section = F.xxhash64("host", F.regexp_extract("path", "^/[^/]*/", 0))
    # Materialize immediately so that all downstream reads see the same generated ids.
    urls = urls.withColumns(
        {"url_id": F.monotonically_increasing_id(), "section": section}
    )
    urls = materialize(urls)
    url_names = urls.select(
        "url_id", "section", "verdict", F.explode(names_by_field).alias("field", "name")
    ).withColumn("name", F.explode("name"))
    name_counts = materialize(
        url_names.groupBy("field", "name")
        .agg(
            F.count("*"),
            _count_sections_with_verdict(BLOCK),
            _count_sections_with_verdict(ALLOW),
        )
        .toDF("field", "name", "rows", BLOCK, ALLOW)
    )
    distinct_names = materialize(name_counts.select("name").distinct())
    tokens = materialize(
        name_counts.join(segment_names(distinct_names, word_counts), "name").select(
            "field", "name", F.explode("words").alias("word"), BLOCK, ALLOW
        )
    )
    total_weight = F.sum("weight").alias("weight")
    host_weight = F.round(F.sum(F.when(F.col("field") == "host", F.col("weight"))), 9)
    weighted_tokens = _skew_safe_left_join(
        tokens, _compute_word_weights(tokens), ["field", "word"], "name"
    )
    name_weights = weighted_tokens.groupBy("field", "name").agg(total_weight)
    blocked, allowed = (
        _count_sections_with_verdict(verdict) + 1 for verdict in (BLOCK, ALLOW)
    )
    log_odds = urls.agg(F.log(blocked / allowed)).scalar() + F.zeroifnull("weight")
    url_weights = (
        HotKeys.by_share(name_counts, ["field", "name"], counts="rows")
        .join(url_names, name_weights, "url_id")
        .groupBy("url_id")
        .agg(total_weight, (host_weight > 0).alias("is_suspect"))
    )
    score = F.round(1 / (1 + F.exp(-log_odds)), 9)
    scored = urls.join(url_weights, "url_id", "left").withColumn("block_score", score)
    return scored.drop("url_id", "section", "covers_host", "weight")


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] | DataFrame,
    word_counts: DataFrame,
    examples: DataFrame | None = None,
    threshold: float = 0.9,
) -> DataFrame:
    """Classify the ``url`` of every page as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, the longest matching ``rule`` (or null), ``verdict``
    and ``block_score``, the naive Bayes probability of blocking. If no rule matches, a URL is
    blocked when its score is at least ``threshold`` and its host words increase the score. A rule
    for one directory of a site thus generalizes to hosts that resemble blocked ones, but a
    directory name alone never blocks a URL. The model is trained on all pages that match a rule,
    plus any ``examples`` (``url`` and ``verdict``). Each *section*, a host's top-level directory,
    counts once. ``word_counts`` is the output of ``count_words`` on prose in the hosts' languages.

    A URL that is null or lacks ``://`` has an empty host and path and is scored with the prior.
    Words that appear in no labelled URL have zero weight. Null ids are kept, rows are deduplicated
    and other columns are ignored. Empty input produces empty output. URLs are not truncated, but
    words are limited to 63 letters.
    """
    urls = apply_rules(split_urls(pages), rules).withColumn("is_page", F.lit(True))
    if examples is not None:
        example_urls = split_urls(
            examples.select(F.col("verdict").alias("page_id"), "url")
        )
        example_urls = example_urls.withColumnRenamed("page_id", "verdict").distinct()
        urls = urls.unionByName(example_urls, allowMissingColumns=True)
    should_block = (F.col("block_score") >= threshold) & F.col("is_suspect")
    predicted_verdict = F.when(should_block, BLOCK).otherwise(ALLOW)
    with scratch_scope(pages.sparkSession) as persist_result:
        return persist_result(
            _with_block_score(urls, materialize(word_counts))
            .where("is_page")
            .withColumn("verdict", F.coalesce("verdict", predicted_verdict))
            .drop("is_page", "is_suspect")
        )
