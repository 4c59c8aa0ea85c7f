"""Reference SQL queries that define each job's expected output, stored next to the job's code.

They are written for DuckDB and favour clarity over performance. The tests compare each Spark job
with its reference query. ``{{name}}`` in a file is a placeholder for the query in ``name.sql``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def definition_files() -> dict[str, Path]:
    """Return the path of every SQL file, keyed by query name."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def expand_sql(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named query as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_definition(match[1])})", sql
    )


def load_definition(name: str) -> str:
    """Load the fully expanded query ``name``, which reads views named after the input tables."""
    return expand_sql(definition_files()[name].read_text(encoding="utf-8"))
