"""Registry of queries by name. Each takes a session and a folder of source tables and returns a DataFrame."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from salesmart.market import queries as market
from salesmart.sales import queries as sales
from salesmart.streaming import queries as streaming
from salesmart.warehouse import queries as warehouse


def discover_queries(
    *modules: ModuleType,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the given query modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = discover_queries(market, sales, warehouse, streaming)
STREAMING_QUERIES = discover_queries(streaming)
