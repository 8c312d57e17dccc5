"""Helpers shared by the tests: table folders, DuckDB statements, row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb

TABLE_NAMES = ("essay_lines", "score_lines", "roster_lines", "exam_record_lines")


def data_dir(scale: str) -> str:
    """The folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with every Parquet table of ``tables_dir`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def _norm(value):
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return list(df.columns), [tuple(r) for r in rows]


def multiset(names: list[str], rows: list[tuple], order: list[str]) -> Counter:
    index = [names.index(n) for n in order]
    return Counter(tuple(_norm(row[i]) for i in index) for row in rows)


def assert_same_rows(df, sql: str, tables_dir: str) -> int:
    """Assert the DataFrame and the statement give the same rows (as multisets)."""
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duck_rows(sql, tables_dir)
    assert sorted(s_names) == sorted(d_names), (s_names, d_names)
    left = multiset(s_names, s_rows, s_names)
    right = multiset(d_names, d_rows, s_names)
    if left != right:
        only_left = list((left - right).items())[:5]
        only_right = list((right - left).items())[:5]
        raise AssertionError(
            f"rows differ: {sum(left.values())} vs {sum(right.values())}; "
            f"only in job: {only_left}; only in statement: {only_right}"
        )
    return sum(left.values())
