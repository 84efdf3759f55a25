"""Catalog of named queries and their reference SQL.

A named query is a function that takes a SparkSession and an archive path. Many have a reference
statement in DuckDB SQL in their package's `sql` directory, written for readability rather than
scale. In a statement, `{{name}}` expands to the named statement as a parenthesised subquery.
"""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "sources",
    "operators",
    "plans",
    "monitoring",
    "analytics",
    "models",
    "streaming",
)
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's `queries` module, keyed by name."""
    modules = [import_module(f"minutegauge.{package}.queries") for package in _PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_query_parameters(query: Query) -> dict[str, str]:
    """Return a named query's keyword-only parameters and their defaults."""
    return dict(query.__kwdefaults__ or {})


@cache
def statement_files() -> dict[str, Traversable]:
    """Return the SQL files from all packages, keyed by statement name."""
    sql_dirs = [package / "sql" for package in resources.files("minutegauge").iterdir()]
    files = [
        file for sql_dir in sql_dirs if sql_dir.is_dir() for file in sql_dir.iterdir()
    ]
    return {
        file.name.removesuffix(".sql"): file
        for file in files
        if file.name.endswith(".sql")
    }


def render_statement(name: str) -> str:
    """Return a statement with its includes recursively expanded, ready to run on an archive."""
    template = statement_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{render_statement(match[1])})", template
    )
