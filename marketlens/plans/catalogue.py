"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans import (
    archive,
    charts,
    cleaning,
    ingest,
    model,
    rankings,
    similarity,
    sketches,
    streams,
    totals,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingest,
    archive,
    totals,
    cleaning,
    rankings,
    sketches,
    charts,
    similarity,
    model,
    streams,
)

# Every public function defined in these modules is registered as a query.
QUERIES: dict[str, Query] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def get_sql_definition(name: str) -> str | None:
    """Return the reference DuckDB SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
