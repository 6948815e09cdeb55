"""Look up the predefined queries and their reference SQL by name."""

import inspect
from collections.abc import Callable
from functools import cache
from importlib import import_module
from importlib.resources import files
from string import Template

from pyspark.sql import DataFrame

TOPICS = (
    "ingestion",
    "dashboard",
    "deployment",
    "congestion",
    "alerts",
    "planning",
    "quality",
    "storage",
    "predictions",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all predefined queries, keyed by name."""
    modules = [import_module(f"{__package__}.{topic}.queries") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def all_sql() -> dict[str, str]:
    """Return the rendered DuckDB SQL for each query that has a template, keyed by name."""
    return {
        name: render_sql(name)
        for name in all_queries()
        if name in _load_sql_templates()
    }


def render_sql(name: str) -> str:
    """Render `<name>.sql`, inlining references such as `FROM $valid_messages` as subqueries."""
    template = _load_sql_templates()[name]
    subqueries = {
        dependency: f"(\n{render_sql(dependency)})"
        for dependency in template.get_identifiers()
    }
    return template.safe_substitute(subqueries)


@cache
def _load_sql_templates() -> dict[str, Template]:
    return {
        entry.name.removesuffix(".sql"): Template(entry.read_text(encoding="utf-8"))
        for topic in TOPICS
        for entry in files(f"{__package__}.{topic}").iterdir()
        if entry.name.endswith(".sql")
    }
