"""Load each query's DuckDB reference SQL, used to verify the Spark results independently.

The files are in the ``sql`` directory of the query's package. A file may start with
``-- uses: first, second`` to reference other files as tables. The form
``alias = file(table)`` includes a file with its ``$rows`` placeholder replaced by ``table``.
"""

import re
from pathlib import Path

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_DEPENDENCY_PATTERN = re.compile(r"(\w+)(?: = (\w+)\((\w+)\))?")


def _read_sql_file(name: str) -> str:
    matches = list(Path(__file__).parent.glob(f"*/sql/{name}.sql"))
    if len(matches) != 1:
        raise LookupError(f"Expected one SQL file named {name}, found {len(matches)}.")
    return matches[0].read_text(encoding="utf-8")


def _collect_dependencies(
    statement: str, dependencies: dict[str, str]
) -> dict[str, str]:
    for alias, name, table in _DEPENDENCY_PATTERN.findall(
        ", ".join(_USES_DIRECTIVE_PATTERN.findall(statement))
    ):
        if alias not in dependencies:
            sql = _read_sql_file(name or alias).replace("$rows", table)
            _collect_dependencies(sql, dependencies)
            dependencies[alias] = sql
    return dependencies


def inline_dependencies(statement: str) -> str:
    """Return ``statement`` with its dependencies prepended as common table expressions."""
    ctes = [
        f"{name} AS (\n{sql})"
        for name, sql in _collect_dependencies(statement, {}).items()
    ]
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"


def load_sql(name: str) -> str:
    """Load the SQL file called ``name`` as a self-contained statement."""
    return inline_dependencies(_read_sql_file(name))
