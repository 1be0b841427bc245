"""Registry of the library's named queries and their reference SQL.

A query is a public function in a package's ``queries`` module. The package's ``sql`` directory may contain a
DuckDB statement with the same name, written for clarity rather than speed; tests compare their results.
"""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = tuple(
    f"viewlake.{name}"
    for name in ("logs", "web", "vod", "streaming", "models", "plans")
)


def get_named_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    modules = [import_module(f"{package}.queries") for package in _QUERY_PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_sql(name: str) -> str | None:
    """Load the DuckDB statement ``<name>.sql``, inlining each ``{{other}}`` reference as a subquery."""
    for package in _QUERY_PACKAGES:
        sql_file = resources.files(package) / "sql" / f"{name}.sql"
        if sql_file.is_file():
            return re.sub(
                r"\{\{(\w+)\}\}",
                lambda match: f"(\n{load_sql(match[1])})",
                sql_file.read_text("utf-8"),
            )
    return None
