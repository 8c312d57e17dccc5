"""Landing tables: one row per delivered text line, stored as Parquet.

Each landing table has the columns ``line_id``, ``file_path``, ``line_no``,
``arrived_at`` and ``line``. ``(file_path, line_no)`` is the line's position,
so "file order" means ``file_path`` ascending in byte order, then ``line_no``.
Readers select only the columns a job needs, so the Parquet scan reads just
those columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LANDING_COLUMNS = ("line_id", "file_path", "line_no", "arrived_at", "line")

ESSAYS = "essay_lines"
SCORES = "score_lines"
ROSTER = "roster_lines"
RECORDS = "exam_record_lines"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` (``NAME.parquet``) in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``tables_dir``, keeping only ``columns``."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def file_order() -> Column:
    """Sort value of a line's position: file path (byte order), then line number."""
    return F.struct(F.col("file_path"), F.col("line_no"))


def folder_after(path: Column | str, prefix: str) -> Column:
    """The path segment right after ``prefix``: ``/landing/essay/term2/...`` gives ``term2``."""
    path = F.col(path) if isinstance(path, str) else path
    return F.substring_index(F.substring_index(path, prefix, -1), "/", 1)
