"""The plain SQL statements of the reports, in DuckDB's dialect over the nine input tables.

They are written for clarity rather than scale. A statement can query another's result as a table by
declaring the dependency on its first line, such as `-- uses: active_positions, shift_sessions`.
"""

import re
from functools import cache
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"\A-- uses: (.+)\n")


@cache
def statements() -> dict[str, Path]:
    """Return the path of each SQL file, keyed by statement name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def plain_sql(name: str) -> str:
    """Return the named statement as a self-contained query."""
    return with_dependencies(_read_statement(name))


def with_dependencies(statement: str) -> str:
    """Prepend a statement's direct and transitive dependencies as CTEs."""
    ctes = [
        f"{name} AS (\n{_read_statement(name)})"
        for name in dict.fromkeys(_get_dependencies(statement))
    ]
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"


def _read_statement(name: str) -> str:
    return statements()[name].read_text(encoding="utf-8")


def _get_dependencies(statement: str) -> list[str]:
    directive = _USES_DIRECTIVE.match(statement)
    names = directive[1].split(", ") if directive else []
    return [
        dep
        for name in names
        for dep in (*_get_dependencies(_read_statement(name)), name)
    ]
