"""Registry of named queries. Each takes a SparkSession and data directory, and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playledger.models import queries as models
from playledger.plans import layer_queries, load_queries, update_queries
from playledger.quality import queries as quality
from playledger.reports import queries as reports
from playledger.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    layer_queries,
    load_queries,
    update_queries,
    quality,
    reports,
    streaming,
    models,
)


def get_named_queries() -> dict[str, Query]:
    """Return the functions in the query modules that take a `data_dir`, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if "data_dir" in inspect.signature(function).parameters
    }


def get_query_summary(query: Query) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(query).partition("\n")[0]
