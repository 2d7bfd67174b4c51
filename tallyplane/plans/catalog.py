"""Look up predefined queries by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyplane.plans import (
    admissions,
    artists,
    descent,
    exports,
    price_models,
    prices,
    reviews,
    streams,
    vectors,
)

_TOPIC_MODULES = (
    exports,
    prices,
    price_models,
    artists,
    reviews,
    admissions,
    descent,
    vectors,
    streams,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the topic modules, keyed by name, in module order."""
    return {
        name: member
        for module in _TOPIC_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }
