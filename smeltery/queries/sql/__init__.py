"""Simple reference implementations of the queries in DuckDB SQL.

The statements deliberately ignore scalability, using self-joins and unpartitioned windows, to stay independent
of the Spark implementations that the tests compare them to. A ``-- include: name`` line expands to the
common table expressions in ``shared/name.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"^-- include: (\w+)$", re.MULTILINE)


def load_statements() -> dict[str, str]:
    """Load the reference SQL, keyed by query name. Approximate and ML queries have no reference SQL."""
    sql_files = (
        file for file in files(__name__).iterdir() if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): _expand_includes(
            file.read_text(encoding="utf-8")
        )
        for file in sql_files
    }


def _expand_includes(sql: str) -> str:
    def resolve_include(match: re.Match[str]) -> str:
        return _expand_includes(
            (files(__name__) / "shared" / f"{match[1]}.sql").read_text(encoding="utf-8")
        )

    return _INCLUDE_PATTERN.sub(resolve_include, sql).strip()
