"""Load the DuckDB reference SQL that tests compare query results against.

Each ``NAME.sql`` is in the ``sql`` folder next to its query and reads the input tables as views.
A ``-- uses: a, b`` line makes ``a.sql`` and ``b.sql`` available as CTEs with those names.
"""

import re
from functools import cache
from pathlib import Path

_PACKAGE = Path(__file__).parent


def load_statements(folder: Path = _PACKAGE) -> dict[str, str]:
    """Return all statements under a folder by name, each with its dependencies included as CTEs."""
    statements = {}
    for name in _read_sql_files(folder):
        sql_by_name = resolve_dependencies(name, folder)
        ctes = (
            f"{cte_name} AS MATERIALIZED (\n{sql})"
            for cte_name, sql in sql_by_name.items()
        )
        statements[name] = f"WITH {', '.join(ctes)}\nSELECT * FROM {name}"
    return statements


def resolve_dependencies(name: str, folder: Path = _PACKAGE) -> dict[str, str]:
    """Return the SQL of a statement and its transitive dependencies, in topological order."""
    sql = (_read_sql_files(_PACKAGE) | _read_sql_files(folder))[name]
    uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
    resolved = {}
    for dependency in uses_match[1].split(", ") if uses_match else []:
        resolved |= resolve_dependencies(dependency, folder)
    return resolved | {name: sql}


@cache
def _read_sql_files(folder: Path) -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8") for path in folder.rglob("*.sql")
    }
