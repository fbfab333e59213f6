"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each package stores them in its `sql` folder, one file per result. They specify a query's output
without regard to scale, and the tests validate the Spark code against them. A file declares its
dependencies in a line such as `-- uses: watch_accepted, search_accepted`. A `${content_kpis}`
placeholder instead inlines that definition as a subquery, so it sees any source table redefined
in the enclosing scope.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"\$\{(\w+)\}")


def get_definition_names() -> set[str]:
    """Return the names of all definitions."""
    return {path.stem for path in _PACKAGE.glob("*/sql/*.sql")}


def render_definition(name: str) -> str:
    """Return the named definition as one statement over the source tables."""
    return resolve_dependencies(_text(name))


def resolve_dependencies(statement: str) -> str:
    """Prepend the dependencies of `statement` as CTEs and expand its placeholders."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _collect_dependencies(statement).items()
    )
    full_sql = f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement
    return _PLACEHOLDER_PATTERN.sub(
        lambda match: f"(\n{render_definition(match[1])})", full_sql
    )


def _text(name: str) -> str:
    (path,) = _PACKAGE.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")


def _collect_dependencies(statement: str) -> dict[str, str]:
    dependencies: dict[str, str] = {}
    for line in _USES_PATTERN.findall(statement):
        for name in line.split(", "):
            sql = _text(name)
            dependencies |= {**_collect_dependencies(sql), name: sql}
    return dependencies
