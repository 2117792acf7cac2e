"""Reference SQL statements for validating each query's results with DuckDB.

Each package keeps its statements in a ``sql`` folder. They are written for clarity, not speed,
and share no logic with the Spark queries. A statement can reference others as tables by declaring
them in a ``-- uses:`` line, where ``statement AS table`` shadows that table from that point on.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statement(name: str) -> str:
    """Load a statement and its dependencies, ready to run against views of the source tables."""
    return prepend_dependencies(_read_sql(name))


def prepend_dependencies(sql: str) -> str:
    """Prepend the statements that ``sql`` depends on as common table expressions."""
    scopes: list[dict[str, str]] = [{}]
    _gather(sql, scopes)
    for scope in filter(None, reversed(scopes)):
        ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in scope.items())
        sql = f"WITH {ctes}\nSELECT * FROM (\n{sql})"
    return sql


def _gather(sql: str, scopes: list[dict[str, str]]) -> None:
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            name, _, shadowed_table = dependency.partition(" AS ")
            if not any(name in scope for scope in scopes):
                body = _read_sql(name)
                _gather(body, scopes)
                scopes[-1][name] = body
            if shadowed_table:
                scopes.append({shadowed_table: f"SELECT * FROM {name}"})


def _read_sql(name: str) -> str:
    for path in _PACKAGE.glob(f"*/sql/{name}.sql"):
        return path.read_text(encoding="utf-8")
    raise KeyError(f"no SQL statement is named {name}")
