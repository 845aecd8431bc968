"""Look up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lauter.queries import (
    audits,
    curation,
    files,
    layers,
    matching,
    operations,
    pages,
    predictions,
    reports,
    streams,
    tables,
)

MODULES = (
    layers,
    operations,
    pages,
    files,
    tables,
    curation,
    audits,
    reports,
    matching,
    predictions,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
