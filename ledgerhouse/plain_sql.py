"""Reference queries in plain DuckDB SQL, used to verify job output independently.

Each package keeps its statements in its ``sql`` folder. They favour readability over performance, and
may reference the raw tables and one another by name.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a reference query exists for the named job or intermediate result."""
    return name in _SQL_FILES


def statement(name: str) -> str:
    """Build a self-contained query for the named statement, with its transitive dependencies as CTEs."""
    queries, dependencies, pending = {}, {}, [name]
    while pending:
        current = pending.pop()
        queries[current] = _SQL_FILES[current].read_text(encoding="utf-8")
        dependencies[current] = sorted(
            _SQL_FILES.keys() & re.findall(r"(?:FROM|JOIN)\s+(\w+)", queries[current])
        )
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in queries
        ]
    ctes = ",\n".join(
        f"{cte} AS (\n{queries[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
