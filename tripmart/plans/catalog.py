"""Lookup of plans and their equivalent SQL queries by name."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable, Iterator
from importlib import resources

from pyspark.sql import DataFrame

from tripmart.plans import (
    advisories,
    auditing,
    checking,
    cleaning,
    loading,
    marts,
    modelling,
    reporting,
    streams,
)

_MODULES = (
    loading,
    cleaning,
    marts,
    reporting,
    checking,
    auditing,
    advisories,
    modelling,
    streams,
)
_SQL_FOLDER = resources.files("tripmart.plans") / "sql"


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the plan modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def plan_sql(name: str) -> str:
    """Build the DuckDB query for a plan, which reads views named after the source tables.

    Each SQL file declares its dependencies in ``-- uses:`` lines. These are prepended to the query
    as common table expressions.
    """
    ctes = [
        f"{cte_name} AS (\n{_read_sql_file(cte_name)})"
        for cte_name in dict.fromkeys(_iter_in_dependency_order(name))
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _iter_in_dependency_order(name: str) -> Iterator[str]:
    for line in re.findall(r"^-- uses: (.+)$", _read_sql_file(name), re.MULTILINE):
        for dependency in line.split(", "):
            yield from _iter_in_dependency_order(dependency)
    yield name


def _read_sql_file(name: str) -> str:
    return (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
