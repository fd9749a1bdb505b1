"""Reference SQL statements for job results.

Alongside the jobs, ``sql/<name>.sql`` defines a result in DuckDB's dialect, over views named after the
tables and as of 2024-07-01 12:00 UTC. The statements deliberately favor readability over scalability,
and the tests compare every job against its statement. ``{{other}}`` inlines the statement of that name.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")
_SQL_PATHS = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether ``name`` has a reference SQL statement. ML, approximate and iterative results have none."""
    return name in _SQL_PATHS


def render_statement(name: str) -> str:
    """Return a self-contained query for ``name``, with includes expanded recursively."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{render_statement(match[1])})",
        _SQL_PATHS[name].read_text(encoding="utf-8"),
    )
