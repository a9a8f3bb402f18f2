"""Query registry that the CLI uses to look up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallybook.queries import (
    audits,
    clients,
    contacts,
    loads,
    maintenance,
    predictions,
    reports,
    sales,
    streams,
)

TOPICS = (
    loads,
    contacts,
    reports,
    audits,
    clients,
    maintenance,
    sales,
    predictions,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the `TOPICS` modules, keyed by name."""
    return {
        name: function
        for module in TOPICS
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
