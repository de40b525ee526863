"""Reference SQL for jobs whose result can be stated as one query.

Each ``sql/<name>.sql`` file computes, over the same tables registered as
views under their own names, what the job ``<name>`` returns. The queries
are written independently of the Spark plans (joins and windows rather than
flags), so agreement between the two is a meaningful check.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
