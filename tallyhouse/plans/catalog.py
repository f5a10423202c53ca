"""Registry of plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.plans import (
    cleaning,
    feeds,
    models,
    quality,
    reports,
    streams,
    warehouse,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (warehouse, cleaning, quality, reports, feeds, models, streams)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
