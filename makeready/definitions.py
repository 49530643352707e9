"""Reference SQL definitions of the job results, in the DuckDB dialect.

Each package's ``sql`` folder specifies what its jobs compute, written for clarity rather than
scale. The tests compare the Spark jobs against these queries.

A definition can reference the raw tables of a data folder and other definitions by name.
``${name}`` inlines a definition as a subquery, with the enclosing file's CTEs overriding any
inputs of the same name.
"""

import re
from collections.abc import Collection
from functools import cache
from importlib.resources import files

_SQL_PACKAGES = ("plans", "streaming")


def list_definitions() -> set[str]:
    """Return the names of all SQL definitions, including intermediate steps."""
    return set(_load_sql_files())


def build_query(name: str, provided_tables: Collection[str] = ()) -> str:
    """Build a self-contained query for ``name`` over the raw tables and ``provided_tables``."""
    ctes = (
        f"{step} AS MATERIALIZED (\n{_render_sql(step)})"
        for step in _resolve_dependencies(name, provided_tables)
    )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str, provided_tables: Collection[str]) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, then ``name``."""
    referenced = (
        set(re.findall(r"\b(?:FROM|JOIN) (\w+)", _load_sql_files()[name]))
        & list_definitions()
    )
    dependencies = sorted(referenced.difference(provided_tables, _get_cte_names(name)))
    return [
        *dict.fromkeys(
            step
            for table in dependencies
            for step in _resolve_dependencies(table, provided_tables)
        ),
        name,
    ]


def _render_sql(name: str) -> str:
    cte_names = _get_cte_names(name)
    return re.sub(
        r"\$\{(\w+)}",
        lambda match: f"({build_query(match[1], cte_names)})",
        _load_sql_files()[name],
    )


def _get_cte_names(name: str) -> list[str]:
    return re.findall(r"(\w+) AS \(\n", _load_sql_files()[name])


@cache
def _load_sql_files() -> dict[str, str]:
    folders = (files("makeready") / package / "sql" for package in _SQL_PACKAGES)
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for folder in folders
        for path in folder.iterdir()
    }
