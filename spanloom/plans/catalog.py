"""Discover named queries and load the reference SQL that defines their expected results."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PLANS_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each subpackage's `queries` module, keyed by name."""
    subpackages = [
        module_info.name
        for module_info in pkgutil.iter_modules([str(_PLANS_DIR)])
        if module_info.ispkg
    ]
    modules = [
        importlib.import_module(f"{__package__}.{subpackage}.queries")
        for subpackage in subpackages
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _expand_sql_includes(path: Path) -> str:
    return _INCLUDE_PATTERN.sub(
        lambda match: _expand_sql_includes(
            _PLANS_DIR / "fragments" / f"{match[1]}.sql"
        ),
        path.read_text("utf-8"),
    )


def load_reference_sql(query: Query, name: str | None = None) -> str | None:
    """Load the DuckDB reference SQL stored alongside a query, or return None if there is none.

    A statement named after the query returns exactly the same result. Approximate queries have a statement under a
    different `name` that returns the exact values. Statements read the store's tables as views and favor simplicity
    over scalability. `{{name}}` is replaced with the shared SQL in `fragments/name.sql`.
    """
    path = Path(inspect.getfile(query)).with_name(f"{name or query.__name__}.sql")
    return _expand_sql_includes(path) if path.exists() else None
