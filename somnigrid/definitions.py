"""Reference SQL definitions of the job outputs, in DuckDB's dialect.

Each ``.sql`` file lives next to the job it defines and favors simplicity over scalability. The tests validate the
Spark jobs against them. A file declares its dependencies in a ``-- uses:`` line, or uses a ``<<name>>`` placeholder
to inline a definition, which is then re-evaluated against the table names in scope at that point.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)
_EMBED_PATTERN = re.compile(r"<<(\w+)>>")


def _load_sql_with_dependencies(name: str, ctes: dict[str, str]) -> None:
    if name not in ctes:
        (path,) = _PACKAGE_DIR.glob(f"*/{name}.sql")
        sql = path.read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                _load_sql_with_dependencies(dependency, ctes)
        ctes[name] = _EMBED_PATTERN.sub(
            lambda match: build_definition_sql(match[1]), sql
        )


def build_definition_sql(name: str) -> str:
    """Build a self-contained query that computes the named result from the raw tables."""
    ctes: dict[str, str] = {}
    _load_sql_with_dependencies(name, ctes)
    return (
        "WITH "
        + ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
