"""Reference implementations of the queries in plain SQL.

Each package keeps these statements in its ``sql`` folder, in DuckDB's dialect, over the twelve
tables of a landing folder. They favour clarity over speed and share no code with the Spark jobs,
which makes them both a readable specification and an independent test oracle.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

# A statement can query other statements as tables by declaring them in a line such as "-- uses: a, b".
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _texts() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def list_statements() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_texts())


def load_statement(name: str) -> str:
    """Return the named statement as one self-contained query."""
    return expand_dependencies(_texts()[name])


def expand_dependencies(query: str) -> str:
    """Prepend the direct and transitive dependencies of ``query`` as common table expressions."""
    graph, pending = {}, _parse_dependencies(query)
    while pending:
        name = pending.pop()
        graph[name] = _parse_dependencies(_texts()[name])
        pending += [dependency for dependency in graph[name] if dependency not in graph]
    if not graph:
        return query
    ctes = ",\n".join(
        f"{name} AS (\n{_texts()[name]})"
        for name in TopologicalSorter(graph).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query}\n)"


def _parse_dependencies(query: str) -> list[str]:
    return [name for line in _USES_PATTERN.findall(query) for name in line.split(", ")]
