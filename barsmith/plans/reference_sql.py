"""Reference SQL (DuckDB dialect) stating what a job returns, used to check the Spark jobs.

Each entry is read from a ``.sql`` file beside the job modules, named after
the job. The SQL runs over the landed tables registered as views under their
own names. ``{{name}}`` in a text stands for the SQL of another job, whose rows it builds on.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda other: reference_sql(other[1]).strip().rstrip(";"), text)


def all_reference_sql() -> dict[str, str]:
    if not SQL_DIR.is_dir():
        return {}
    return {p.stem: reference_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}
