"""DuckDB SQL reference implementations of the queries, used to cross-check results in tests.

The statements read the input tables by name. They may also reference each other by file name.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib.resources import files


def has_statement(name: str) -> bool:
    """Return whether the named query has a SQL reference implementation."""
    return name in _load_statements()


def get_statement(name: str) -> str:
    """Build a self-contained SQL statement for a query, with its dependencies as CTEs."""
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        referenced_tables = re.findall(
            r"\b(?:FROM|JOIN) (\w+)", _load_statements()[current]
        )
        dependencies[current] = sorted(_load_statements().keys() & referenced_tables)
        pending += dependencies[current]
    order = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]})" for cte_name in order
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_statements() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    }
