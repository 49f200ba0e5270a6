"""Command-line interface. Each subcommand is a thin wrapper over ``plans`` or ``streaming``."""

import argparse
import inspect
import json
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

from factatlas.functions.text import Analyser
from factatlas.operators.articles import drop_duplicate_pages, drop_incomplete
from factatlas.operators.extraction import extract_page_records
from factatlas.plans import answering, extraction, indexing, updates
from factatlas.profiles import COUNTRY, SETTLEMENT, Profile
from factatlas.queries.catalog import discover_queries
from factatlas.schemas import REQUESTS_SCHEMA, REVISIONS_SCHEMA, TABLE_SCHEMAS
from factatlas.search import completions, single
from factatlas.search.answers import answer_line
from factatlas.search.ranking import TOP_K
from factatlas.search.requests import EXIT_LINE, deduplicate_requests
from factatlas.session import build_session
from factatlas.sources import dumps, record_files
from factatlas.sources.index_files import build_skipping_tables, read_index
from factatlas.sources.store import Store
from factatlas.sources.workspace import scratch_scope
from factatlas.streaming import alerts, pages, requests
from factatlas.streaming.feeds import read_feed

PROFILES = {"country": COUNTRY, "settlement": SETTLEMENT}

Handler = Callable[[SparkSession, Namespace], None]


def _profile(name_or_file: str) -> Profile:
    if name_or_file in PROFILES:
        return PROFILES[name_or_file]
    try:
        return Profile(**json.loads(Path(name_or_file).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"cannot read the profile: {error}") from error


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) == 0:
        raise argparse.ArgumentTypeError("must be a whole number above 0")
    return int(text)


ARGUMENTS = {
    "dump": {"help": "an XML dump file, or a folder of them"},
    "folder": {"help": "a folder of record files"},
    "output": {"help": "a new folder for the results"},
    "index": {"help": "the path of a saved index"},
    "store": {"help": "the path at which the job keeps its tables"},
    "line": {"help": "a flag and a query in quotes, such as '-cap euro'"},
    "words": {"help": "the words to look for, in quotes"},
    "typed": {"help": "what has been typed so far"},
    "requests": {"help": "Parquet files of search requests"},
    "revisions": {"help": "Parquet files of page revisions"},
    "searches": {"help": "Parquet files with search_id and query_text"},
    "table": {"help": "the name of one of the store's tables"},
    "name": {"help": "one of the names that the command 'queries' lists"},
    "tables": {"help": "a folder with one Parquet file or folder per input table"},
    "--format": {
        "choices": record_files.FORMATS,
        "default": "parquet",
        "help": "of the records",
    },
    "--profile": {
        "type": _profile,
        "default": COUNTRY,
        "help": f"{', '.join(PROFILES)}, or a JSON file with the fields of a Profile",
    },
    "--hits": {
        "type": _positive,
        "default": TOP_K,
        "help": "per query (default: %(default)s)",
    },
    "--any-syntax": {
        "action": "store_true",
        "help": "also answer queries that use syntax",
    },
    "--unspaced": {
        "action": "store_true",
        "help": "find words inside Chinese and Japanese text",
    },
    "--with-index": {
        "action": "store_true",
        "help": "also keep an index of the records",
    },
    "--files-per-step": {"type": _positive, "default": extraction.FILES_PER_STEP},
    "--max-steps": {"type": _positive, "help": "stop after this many steps"},
    "--interval": {"help": "keep running with a batch every, say, '1 minute'"},
    "--save": {
        "help": "write all rows to this new Parquet folder instead of printing the first"
    },
}

_commands: list[tuple[Handler, Sequence[str]]] = []


def _register_command(*arguments: str) -> Callable[[Handler], Handler]:
    """Register a function as a subcommand of the same name, using its docstring as help text."""

    def decorator(handler: Handler) -> Handler:
        _commands.append((handler, arguments))
        return handler

    return decorator


def _collect_by_rank(hits: DataFrame) -> list[Row]:
    """Collect one search's hits (at most ``--hits`` rows) to the driver, sorted by rank."""
    return sorted(hits.collect(), key=lambda hit: hit.rank)


def _print_answers(answers: DataFrame) -> None:
    rows = _collect_by_rank(answers)
    print(
        f"Hits: {rows[0].hit_count}, with an answer: {len(rows)}"
        if rows
        else "No answer."
    )
    for row in rows:
        print(row.rank, row.country_name, row.answer, sep="\t")


def _print_or_save(df: DataFrame, path: str | None) -> None:
    if path:
        df.write.parquet(path)
    else:
        df.show(truncate=60)


def _read_dump_articles(spark: SparkSession, dump_path: str) -> DataFrame:
    return drop_incomplete(dumps.valid_pages(dumps.read_pages(spark, dump_path)))


@_register_command("dump", "output")
def load_dump(spark: SparkSession, args: Namespace) -> None:
    """Load a dump into a typed page table and quarantine malformed pages."""
    extraction.load_dump(spark, args.dump, args.output)


@_register_command("dump", "output", "--format", "--profile")
def extract(spark: SparkSession, args: Namespace) -> None:
    """Extract a dump's facts to OUTPUT/records, grouped by title."""
    extraction.extract_dump(spark, args.dump, args.output, args.format, args.profile)


@_register_command("dump", "store", "--files-per-step", "--max-steps", "--profile")
def extract_in_steps(spark: SparkSession, args: Namespace) -> None:
    """Extract dump files in batches so that an interrupted run can resume."""
    num_files_processed = extraction.extract_in_steps(
        spark, args.dump, args.store, args.files_per_step, args.max_steps, args.profile
    )
    print(f"Files finished in this run: {num_files_processed}")


@_register_command("folder", "output")
def import_lines(spark: SparkSession, args: Namespace) -> None:
    """Convert legacy record files (one Python literal per line) into a typed table."""
    extraction.import_lines(
        record_files.read_record_lines(spark, args.folder), args.output
    )


@_register_command("folder", "index", "--format")
def index_records(spark: SparkSession, args: Namespace) -> None:
    """Index the records written by 'extract'."""
    indexing.index_grouped_records(spark, args.folder, args.index, args.format)


@_register_command("folder", "index")
def index_lines(spark: SparkSession, args: Namespace) -> None:
    """Index legacy record files (one Python literal per line)."""
    indexing.index_record_lines(spark, args.folder, args.index)


@_register_command("dump", "index", "--unspaced")
def index_articles(spark: SparkSession, args: Namespace) -> None:
    """Build a full-text index of all articles in a dump."""
    analyser = Analyser.UNSPACED if args.unspaced else Analyser.WORDS
    indexing.index_articles(_read_dump_articles(spark, args.dump), args.index, analyser)


@_register_command("index")
def tune_index(spark: SparkSession, args: Namespace) -> None:
    """Build or refresh the data-skipping tables for pattern and common-term queries."""
    build_skipping_tables(spark, args.index)


@_register_command("index", "requests")
def build_completions(spark: SparkSession, args: Namespace) -> None:
    """Build an index's autocomplete table for 'complete', ranked using past requests."""
    requests_df = deduplicate_requests(
        spark.read.schema(REQUESTS_SCHEMA).parquet(args.requests), "session_id"
    )
    completions.write_completions(
        read_index(spark, args.index), requests_df, args.index
    )


@_register_command("index", "typed")
def complete(spark: SparkSession, args: Namespace) -> None:
    """Print the top autocomplete suggestions for the last word typed."""
    completions_df = completions.read_completions(spark, args.index)
    for suggestion in _collect_by_rank(
        completions.complete(completions_df, args.typed)
    ):
        print(suggestion.term)


@_register_command("index", "line", "--hits")
def search(spark: SparkSession, args: Namespace) -> None:
    """Search a record index and print the answers to a single request."""
    _print_answers(answer_line(read_index(spark, args.index), args.line, args.hits))


@_register_command("index", "--hits")
def search_lines(spark: SparkSession, args: Namespace) -> None:
    """Run 'search' for each line of standard input until '-exit' is read."""
    index = read_index(spark, args.index)
    for line in (line.rstrip("\n") for line in sys.stdin):
        if line == EXIT_LINE:
            break
        try:
            with scratch_scope(spark):
                _print_answers(answer_line(index, line, args.hits))
        except ValueError as error:
            print(error)


@_register_command("index", "words", "--hits")
def search_articles(spark: SparkSession, args: Namespace) -> None:
    """Search a full-text index and print the titles of the top-ranked articles."""
    index = read_index(spark, args.index)
    search_fn = (
        single.best_word_hits
        if index.analyser is Analyser.UNSPACED
        else single.best_hits
    )
    top_hits = search_fn(index, args.words, args.hits)
    for hit in _collect_by_rank(
        single.fetch_documents(top_hits, index.docs.select("doc_id", "title"))
    ):
        print(hit.rank, hit.title, hit.score, sep="\t")


@_register_command("index", "requests", "output", "--hits", "--any-syntax")
def answer(spark: SparkSession, args: Namespace) -> None:
    """Answer a table of requests using a record index."""
    requests_df = spark.read.schema(REQUESTS_SCHEMA).parquet(args.requests)
    answering.answer_requests(
        requests_df, args.index, args.output, args.hits, args.any_syntax
    )


@_register_command("dump", "output", "line", "--hits")
def ask_dump(spark: SparkSession, args: Namespace) -> None:
    """Extract and index a dump, then print the answers to a single request."""
    _print_answers(
        answering.answer_from_dump(spark, args.dump, args.output, args.line, args.hits)
    )


@_register_command("dump", "store", "--with-index")
def track(spark: SparkSession, args: Namespace) -> None:
    """Save a dump's records as the starting point for 'merge' or 'follow-records'."""
    records = drop_duplicate_pages(
        extract_page_records(_read_dump_articles(spark, args.dump))
    )
    updates.save_records(records, args.store, args.with_index)


@_register_command("revisions", "store")
def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a table of revisions into the tracked records and their index."""
    updates.merge_revisions(
        spark.read.schema(REVISIONS_SCHEMA).parquet(args.revisions), args.store
    )


@_register_command("dump", "store", "--interval")
def follow_dumps(spark: SparkSession, args: Namespace) -> None:
    """Maintain the 'titles' table from a stream of dump files."""
    pages.start_dumps_stream(
        spark, args.dump, args.store, args.interval
    ).awaitTermination()


@_register_command("revisions", "store", "--interval")
def follow_records(spark: SparkSession, args: Namespace) -> None:
    """Maintain the 'records' table and its index, if any, from a stream of revisions."""
    stream_df = read_feed(spark, args.revisions, REVISIONS_SCHEMA)
    pages.start_records_stream(stream_df, args.store, args.interval).awaitTermination()


@_register_command("revisions", "index", "--interval")
def follow_text_index(spark: SparkSession, args: Namespace) -> None:
    """Maintain a full-text index from a stream of revisions."""
    stream_df = read_feed(spark, args.revisions, REVISIONS_SCHEMA)
    pages.start_text_index_stream(
        stream_df, args.index, args.interval
    ).awaitTermination()


@_register_command("revisions", "searches", "store", "--interval")
def follow_alerts(spark: SparkSession, args: Namespace) -> None:
    """Maintain the 'alerts' table by matching incoming revisions against saved searches."""
    stream_df = read_feed(spark, args.revisions, REVISIONS_SCHEMA)
    searches = spark.read.schema(TABLE_SCHEMAS["saved_searches"]).parquet(args.searches)
    alerts.start_alerts_stream(
        stream_df, searches, args.store, args.interval
    ).awaitTermination()


@_register_command("requests", "index", "store", "--interval")
def follow_replies(spark: SparkSession, args: Namespace) -> None:
    """Maintain the 'replies' table by answering incoming requests."""
    stream_df = read_feed(spark, args.requests, REQUESTS_SCHEMA)
    requests.start_replies_stream(
        stream_df, args.index, args.store, args.interval
    ).awaitTermination()


@_register_command("requests", "store", "--interval")
def follow_traffic(spark: SparkSession, args: Namespace) -> None:
    """Maintain the 'hours' table by counting incoming requests."""
    stream_df = read_feed(spark, args.requests, REQUESTS_SCHEMA)
    requests.start_traffic_stream(
        stream_df, args.store, args.interval
    ).awaitTermination()


@_register_command("requests", "store", "--interval")
def follow_visits(spark: SparkSession, args: Namespace) -> None:
    """Maintain the 'visits' table by sessionizing incoming requests."""
    stream_df = read_feed(spark, args.requests, REQUESTS_SCHEMA)
    requests.start_visits_stream(
        stream_df, args.store, args.interval
    ).awaitTermination()


@_register_command("store", "table", "--save")
def show(spark: SparkSession, args: Namespace) -> None:
    """Print or export the current rows of a table in a store."""
    _print_or_save(Store(spark, args.store).read(args.table), args.save)


@_register_command("store")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact all updates into a store's tables and list the paths no longer in use."""
    store = Store(spark, args.store)
    if not store.version:
        raise FileNotFoundError(f"Nothing has been published at {args.store}.")
    store.compact()
    store.publish()
    print(*store.unused_paths(), sep="\n")


@_register_command("name", "tables", "--save")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a directory of tables."""
    queries = discover_queries()
    if args.name not in queries:
        raise ValueError(f"There is no query {args.name!r}.")
    _print_or_save(queries[args.name](spark, args.tables), args.save)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "factatlas", description="Wiki dumps to searchable facts."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for handler, arguments in _commands:
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query_fn in discover_queries().items():
            print(f"{name:32}{inspect.getdoc(query_fn).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("factatlas").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    try:
        with scratch_scope(spark):
            args.handler(spark, args)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        print(f"factatlas: {error}", file=sys.stderr)
        return 1
    return 0
