"""Load the DuckDB reference SQL that is stored alongside the queries and defines their expected results."""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def sql_names() -> set[str]:
    """Return the names of all SQL files in the package, without extensions."""
    return {path.stem for path in _PACKAGE_DIR.rglob("*.sql")}


def read_sql(name: str) -> str:
    """Read `name`.sql, recursively inlining each `${other}` file reference as a subquery."""
    (path,) = _PACKAGE_DIR.rglob(f"{name}.sql")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{read_sql(match[1])})", path.read_text(encoding="utf-8")
    )
