"""Look up the library's queries and their plain SQL definitions by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from graphlib import TopologicalSorter
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from homelake.plans.analyses import queries as analyses
from homelake.plans.bronze import queries as bronze
from homelake.plans.gold import queries as gold
from homelake.plans.lake import queries as lake
from homelake.plans.linking import queries as linking
from homelake.plans.models import queries as models
from homelake.plans.quality import queries as quality
from homelake.plans.silver import queries as silver
from homelake.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (lake, bronze, silver, gold, analyses, linking, models, quality, streaming)
_USES_PREFIX = "-- uses:"


def all_queries() -> dict[str, Query]:
    """Return all public query functions by name. Each takes a session and a directory of input tables."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_files() -> dict[str, Path]:
    """Return the paths of the SQL files stored alongside the jobs, keyed by query name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("**/sql/*.sql"))
    }


def sql_definition(name: str) -> str:
    """Build a single DuckDB statement that computes the query ``name`` from the input tables.

    Each SQL file declares its dependencies in a ``-- uses: a, b`` line; these are inlined as CTEs.
    """
    files = sql_files()
    sql_by_name: dict[str, str] = {}
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        if current not in sql_by_name:
            sql_by_name[current] = files[current].read_text(encoding="utf-8")
            declarations = (
                line.removeprefix(_USES_PREFIX)
                for line in sql_by_name[current].splitlines()
                if line.startswith(_USES_PREFIX)
            )
            dependencies[current] = [
                dependency.strip()
                for line in declarations
                for dependency in line.split(",")
            ]
            pending += dependencies[current]
    ctes = ",\n".join(
        f"{cte} AS (\n{sql_by_name[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
