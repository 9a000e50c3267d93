"""Load the DuckDB reference SQL for each exact report from `sql/`.

The SQL is written for readability rather than scale. It reads the inputs as views under their
table names. A file declares its dependencies on its first line, as in `-- uses: a, b`.
`{{name}}` expands to another file's full statement, so that it can be run on other inputs.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from importlib.resources import files

_USES_PREFIX = "-- uses:"


def _text(name: str) -> str:
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def _dependency_graph(name: str) -> dict[str, list[str]]:
    first_line = _text(name).partition("\n")[0]
    deps = (
        first_line.removeprefix(_USES_PREFIX).split(",")
        if first_line.startswith(_USES_PREFIX)
        else []
    )
    graph = {name: [dep.strip() for dep in deps]}
    for dep in graph[name]:
        graph |= _dependency_graph(dep)
    return graph


def build_table_sql(name: str) -> str:
    """Build a self-contained SQL statement for the named table, with dependencies as CTEs."""
    cte_names = TopologicalSorter(_dependency_graph(name)).static_order()
    ctes = ",\n".join(f"{cte_name} AS (\n{_text(cte_name)})" for cte_name in cte_names)
    ctes = re.sub(r"\{\{(\w+)\}\}", lambda match: build_table_sql(match[1]), ctes)
    return f"WITH {ctes}\nSELECT * FROM {name}"
