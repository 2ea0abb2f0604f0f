"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify results.

Each query's statement is in ``sql/<query>.sql`` in its package. A ``-- uses: a, b`` directive lists common table
expressions (CTEs) to prepend from ``operators/sql``; ``a as c`` includes one under an alias. Statements reference the
dataset's tables by their original names.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_SQL_DIR = _PACKAGE_DIR / "operators" / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)\n", re.MULTILINE)


def list_statement_names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    return sorted(_files())


def load_statement(name: str) -> str:
    """Load a query's SQL statement, including its shared CTEs."""
    return prepend_shared_ctes(_files()[name].read_text(encoding="utf-8"))


def prepend_shared_ctes(sql: str) -> str:
    """Return the statement with the shared CTEs it depends on prepended."""
    ctes = {**_resolve_shared_ctes(sql), "result": sql}
    cte_definitions = ",\n".join(
        f"{name} AS (\n{_USES_PATTERN.sub('', body)})" for name, body in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM result"


def _files() -> dict[str, Path]:
    return {
        path.stem: path
        for path in _PACKAGE_DIR.glob("*/sql/*.sql")
        if path.parent != _SHARED_SQL_DIR
    }


def _resolve_shared_ctes(sql: str) -> dict[str, str]:
    """Recursively resolve the shared CTEs used by ``sql``, in dependency order."""
    ctes: dict[str, str] = {}
    for directive in _USES_PATTERN.findall(sql):
        for dependency in directive.split(", "):
            name, _, alias = dependency.partition(" as ")
            body = (_SHARED_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
            ctes.update({**_resolve_shared_ctes(body), alias or name: body})
    return ctes
