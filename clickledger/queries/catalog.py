"""Registry of all ready-to-run queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickledger.queries import (
    audits,
    daily,
    loads,
    predictions,
    ranking,
    reports,
    runs,
    streams,
    trace_rows,
    trace_totals,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        daily,
        ranking,
        runs,
        loads,
        reports,
        audits,
        predictions,
        streams,
        trace_rows,
        trace_totals,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
