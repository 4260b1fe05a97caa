"""Reference SQL definitions of job results, to be run in DuckDB against the input tables.

Each definition is a `.sql` file next to its job. It specifies the expected output, favouring clarity over
scalability, and can declare dependencies on other definitions in a `-- uses:` line.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_definition(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _SQL_FILES


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    dependencies = {}
    for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            dependencies |= _load_with_dependencies(dependency)
    return dependencies | {name: sql}


def sql_definition(name: str) -> str:
    """Return a definition as a single SQL statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
