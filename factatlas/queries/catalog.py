"""Registry of all named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from factatlas.queries import (
    estimates,
    extraction,
    indexing,
    learning,
    links,
    records,
    revisions,
    search,
    steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    extraction,
    records,
    indexing,
    search,
    revisions,
    links,
    streams,
    estimates,
    learning,
    steps,
)


def discover_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
