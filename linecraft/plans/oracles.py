"""DuckDB statements that state what the batch jobs return.

Each ``sql/NAME.sql`` file holds one statement over the landing tables,
registered as views under their own names (``essay_lines``, ``score_lines``,
``roster_lines``, ``exam_record_lines``). The test suite runs a job and its
statement on the same tables and compares the rows.
"""

from __future__ import annotations

from importlib import resources


def oracle_names() -> list[str]:
    """Names of the jobs that have a statement."""
    folder = resources.files("linecraft.plans") / "sql"
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))


def oracle_sql(name: str) -> str:
    """The statement for job ``name``."""
    return (resources.files("linecraft.plans") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
