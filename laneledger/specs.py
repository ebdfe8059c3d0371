"""Reference SQL queries for validating job output against DuckDB.

Each query is a ``.sql`` file next to its job's code. It reads the input tables as views of the
same name, and an ``{{other}}`` placeholder expands to ``other.sql`` as a parenthesized subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


def has_spec(name: str) -> bool:
    """Return whether ``<name>.sql`` exists. Jobs with partly unspecified output have no spec."""
    return name in _find_spec_files()


def load_sql_spec(name: str) -> str:
    """Return the query in ``<name>.sql`` with all placeholders expanded."""
    return expand_placeholders(_find_spec_files()[name].read_text(encoding="utf-8"))


def expand_placeholders(sql: str) -> str:
    """Recursively replace each ``{{name}}`` placeholder with the corresponding subquery."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql_spec(match[1])})", sql)


@cache
def _find_spec_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
