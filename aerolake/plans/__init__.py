"""Named queries over an archive directory, each a function of ``(spark, data_dir)``.

A plan only wires archive tables to the library's jobs and reports. Plans that write tables replay
the archive into a new lake under the shared directory and return the stored data.

Where a plan can be expressed in SQL, the adjacent ``<PLAN>_SQL`` constant holds a DuckDB reference
query, written for clarity rather than scale. The tests compare each plan's output with that query.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "bronze",
    "silver",
    "gold",
    "stages",
    "matching",
    "quality",
    "upkeep",
    "streams",
    "weather",
    "traffic",
    "exposure",
    "learning",
)


def all_plans() -> dict[str, Plan]:
    """Return all plans keyed by name, in topic order."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def sql_statements() -> dict[str, str]:
    """Return the DuckDB reference query for each plan that has one, keyed by plan name."""
    statements = {
        name: getattr(inspect.getmodule(plan), f"{name.upper()}_SQL", None)
        for name, plan in all_plans().items()
    }
    return {name: query for name, query in statements.items() if query}
