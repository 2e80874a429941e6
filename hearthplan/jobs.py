"""Job discovery for the modules in :mod:`hearthplan.plans`."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hearthplan.plans import (
    budgets,
    dashboard,
    estimates,
    feed,
    landlords,
    loading,
    quality,
    scoring,
    stock,
)

JOB_MODULES = [
    loading,
    quality,
    scoring,
    dashboard,
    stock,
    budgets,
    landlords,
    estimates,
    feed,
]


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in ``JOB_MODULES``, keyed by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
