"""Access to the DuckDB statements that lie beside the queries and state their results a second, independent time."""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_statement(name: str) -> str:
    """The statement in ``<name>.sql``, over views that are named after the source tables."""
    (path,) = _PACKAGE_DIR.rglob(f"{name}.sql")
    return expand_subqueries(path.read_text(encoding="utf-8"))


def expand_subqueries(sql: str) -> str:
    """Replace each ``{{name}}`` by the statement of that name, as a subquery."""
    return re.sub(r"\{\{(\w+)\}\}", lambda use: f"(\n{load_statement(use[1])})", sql)
