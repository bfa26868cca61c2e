"""Predefined queries that run the jobs and reports over a directory of Parquet tables.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. All writes go to a scratch
directory, so the tables in ``data_dir`` are never modified. The ``*_sql`` modules provide equivalent
DuckDB SQL, which the tests use as a reference.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meterlake.queries import (
    anomalies,
    catalog,
    changes,
    events,
    facts,
    forecasts,
    kpis,
)

QUERY_MODULES = (
    catalog,
    facts,
    kpis,
    events,
    changes,
    forecasts,
    anomalies,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
