"""DuckDB statements that restate what a query returns, for testing.

Each ``sql/{name}.sql`` file is a statement over the tables registered as
views under their own names (``ad_clicks``, ``click_text``,
``segment_weights``, ...). It is an independent restatement of the query's
definition, written with plain SQL windows and joins, used to check the
Spark job's result. ``{name}`` in a statement stands for another file's.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    statement = (SQL_DIR / f"{name}.sql").read_text()
    return re.sub(r"\(\{(\w+)\}\)", lambda other: f"(\n{reference_sql(other[1])}\n)", statement)


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
