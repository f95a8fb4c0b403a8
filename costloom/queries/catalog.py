"""Registry of predefined queries by name, used by the CLI and tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from costloom.queries import (
    additive,
    estimates,
    fields,
    items,
    lookups,
    materials,
    prices,
    repair,
    snapshots,
    streams,
    summaries,
    weighted,
    workload,
)

TOPICS = (
    additive,
    weighted,
    prices,
    repair,
    items,
    snapshots,
    materials,
    workload,
    streams,
    estimates,
    lookups,
    summaries,
    fields,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in TOPICS
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
