"""Named queries over a folder of input tables. Each is a function of ``(spark, data_dir)`` that returns a DataFrame.

Anything a query writes goes to scratch storage and lasts for the lifetime of the application. To persist it, call the
underlying job with your own output paths. Companion ``_sql`` modules define the equivalent queries in plain SQL.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from brickbeta.queries import (
    assets,
    correlations,
    ingest,
    market,
    modelling,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in (ingest, correlations, market, assets, upkeep, modelling, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
