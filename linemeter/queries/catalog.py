"""Registry of queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linemeter.queries import (
    charges,
    churn,
    core,
    customers,
    models,
    quality,
    quota,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (core, quota, charges, churn, customers, quality, streams, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function) and function.__module__ == module.__name__
}
