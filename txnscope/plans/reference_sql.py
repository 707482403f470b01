"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each statement lives in ``sql/<job name>.sql``, named for the job it
describes, and is used to test the job against an independent engine over
the same tables (registered as views under their table names).  A
``{{fragment}}`` placeholder includes ``sql/<fragment>.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")
# Fragments only included by other statements.
FRAGMENTS = {"silver_rows", "scored_rows", "decoded_messages", "message_silver_rows", "split_rows", "holdout_metrics"}


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(name: str) -> str:
    """The statement for ``name`` with its fragments included."""
    text = _strip_comments((SQL_DIR / f"{name}.sql").read_text())
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1)), text)


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in FRAGMENTS)
