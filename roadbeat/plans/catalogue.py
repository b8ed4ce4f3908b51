"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from roadbeat.plans import (
    cleaning,
    counts,
    episodes,
    estimates,
    hotspots,
    incidents,
    ingest,
    live,
    predictions,
    quality,
    serving,
    streams,
)

PLAN_MODULES = (
    ingest,
    cleaning,
    serving,
    counts,
    hotspots,
    live,
    episodes,
    quality,
    incidents,
    streams,
    estimates,
    predictions,
)


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in PLAN_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
