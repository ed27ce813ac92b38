"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ladderflow.plans import (
    audits,
    consuming,
    files,
    kpis,
    live,
    loading,
    messages,
    modeling,
)

Plan = Callable[[SparkSession, str], DataFrame]


def get_all_plans() -> dict[str, Plan]:
    """Return all public functions defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in (
            files,
            modeling,
            messages,
            loading,
            consuming,
            live,
            kpis,
            audits,
        )
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }
