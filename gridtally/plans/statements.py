"""Reference queries in DuckDB SQL, used to verify the Spark results independently.

Each statement is a ``.sql`` file next to its Spark query. A ``-- with: a, b`` header on the first
line lists the other statements it depends on.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_DEPENDENCY_HEADER = "-- with:"


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def get_statement_names() -> set[str]:
    """Return the names of all statements, including shared CTEs."""
    return set(_load_statements())


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's direct and transitive dependencies in topological order."""
    header = _load_statements()[name].partition("\n")[0]
    direct_deps = (
        header.removeprefix(_DEPENDENCY_HEADER).replace(",", " ").split()
        if _DEPENDENCY_HEADER in header
        else []
    )
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in (*_resolve_dependencies(direct_dep), direct_dep)
        )
    )


def statement(name: str) -> str:
    """Build a self-contained SQL statement that references the source tables by name."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
