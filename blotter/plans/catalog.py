"""Query discovery and reference SQL loading."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib.resources import files
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from blotter import plans

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of each subpackage's ``queries`` module, keyed by name."""
    subpackages = (
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__)
        if module_info.ispkg
    )
    modules = (
        importlib.import_module(f"{plans.__name__}.{subpackage}.queries")
        for subpackage in subpackages
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_reference_sql(query: Query) -> str | None:
    """Return a query's DuckDB reference SQL, or None if it has none. The SQL expects views named after the tables."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    if not sql_path.is_file():
        return None
    sql = sql_path.read_text(encoding="utf-8")
    return with_shared_ctes(sql) if query.__module__.startswith(plans.__name__) else sql


def with_shared_ctes(sql: str) -> str:
    """Prepend the shared CTEs from ``terms.sql`` to a statement."""
    shared_ctes = (files(plans) / "terms.sql").read_text(encoding="utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{sql}\n)"
