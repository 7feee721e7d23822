"""Load the jobs' DuckDB reference queries, stored in an `sql` folder next to each job's module.

The queries document the expected results and let tests validate Spark against a second engine.
A query can include a shared one from `plans/sql/shared` with a `{{name}}` placeholder.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "plans" / "sql" / "shared"


def load_job_sql(job: Callable) -> str | None:
    """Return the reference query for `job`, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return _expand_includes(path) if path.exists() else None


def _expand_includes(path: Path) -> str:
    sql = path.read_text(encoding="utf-8").strip()
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: _expand_includes(_SHARED_SQL_DIR / f"{match[1]}.sql"),
        sql,
    )
