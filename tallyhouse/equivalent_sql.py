"""Reference DuckDB queries that reproduce each job's result from the input tables.

The queries live in the `sql` directory next to the job's code. They document what a job returns
and provide the expected results in tests. `{{name}}` includes the query from `name.sql`.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def has_sql(name: str) -> bool:
    return name in _find_sql_files()


def load_sql(name: str) -> str:
    """Load `name.sql`, recursively expanding its includes as subqueries."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_sql(match[1])})", template)
