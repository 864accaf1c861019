"""Load the DuckDB reference SQL used to validate query results.

Each package keeps its statements in a ``sql`` directory. A directive such as
``-- uses: ingest/decoded_payments`` includes another file as a CTE, named after that file or
aliased with ``as``.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_DIRECTIVE_RE = re.compile(r"^-- uses: (.*)\n", re.MULTILINE)


def has_sql(name: str) -> bool:
    """Return whether a SQL file exists for ``name``, given as ``package/file``."""
    return _get_sql_path(name).is_file()


def load_sql(name: str) -> str:
    """Load the statement named ``package/file``, with its dependencies inlined as CTEs."""
    sql = _get_sql_path(name).read_text("utf-8")
    ctes = [
        _build_cte(dependency)
        for line in _USES_DIRECTIVE_RE.findall(sql)
        for dependency in line.split(", ")
    ]
    if not ctes:
        return sql
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{_USES_DIRECTIVE_RE.sub('', sql)})\n"
    )


def _get_sql_path(name: str) -> Path:
    package, stem = name.split("/")
    return Path(__file__).parent / package / "sql" / f"{stem}.sql"


def _build_cte(dependency: str) -> str:
    name, _, alias = dependency.partition(" as ")
    return f"{alias or name.split('/')[1]} AS (\n{load_sql(name)})"
