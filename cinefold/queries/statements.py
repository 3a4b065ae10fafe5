"""DuckDB reference SQL for validating query results against a second engine.

``sql/<name>.sql`` selects from the input tables and from the other SQL files listed as
dependencies on its ``-- uses:`` line.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from importlib.resources import files

_SQL_FOLDER = files("cinefold.queries") / "sql"


def has_sql_statement(name: str) -> bool:
    """Return whether the query has a reference SQL file defining its exact result."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def build_sql_statement(name: str) -> str:
    """Build a self-contained SQL statement with all dependencies inlined as common table expressions."""
    sql_by_name = {}
    dependencies = {}
    pending = [name]
    while pending:
        cte = pending.pop()
        sql_by_name[cte] = (_SQL_FOLDER / f"{cte}.sql").read_text(encoding="utf-8")
        dependencies[cte] = re.findall(
            r"\w+", " ".join(re.findall("(?m)^-- uses:(.*)", sql_by_name[cte]))
        )
        pending += [dep for dep in dependencies[cte] if dep not in sql_by_name]
    cte_definitions = (
        f"{cte} AS (\n{sql_by_name[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(cte_definitions) + f"\nSELECT * FROM {name}"
