"""Registry of ready-to-run queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spendloom.plans import (
    analytics,
    checks,
    dimensions,
    facts,
    reports,
    streams,
    transforms,
    warehouse,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        warehouse,
        facts,
        reports,
        dimensions,
        analytics,
        streams,
        transforms,
        checks,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
