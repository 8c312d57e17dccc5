"""Keyed aggregations: sums, token counts and last-value-wins per key.

All of them are ``groupBy`` aggregates, which Spark runs with a partial
(map-side) aggregate before the shuffle. A key that holds a large share of
the rows is therefore combined inside each task and crosses the shuffle as a
single row per task, whatever its size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linecraft.operators.records import tokenize


def checked_sum(value: Column | str) -> Column:
    """64-bit sum aggregate that fails the job if the total doesn't fit, whatever the ANSI setting.

    Rows are added as decimals, so the order in which they meet decides nothing.
    """
    col = (F.col(value) if isinstance(value, str) else value).cast("bigint")
    total = F.sum(col.cast("decimal(19,0)"))
    fits = total.between(F.lit(-(2**63)).cast("decimal(19,0)"), F.lit(2**63 - 1).cast("decimal(19,0)"))
    return F.when(total.isNull() | fits, total.cast("bigint")).otherwise(F.raise_error(F.lit("64-bit sum overflow")).cast("bigint"))


def sum_by_key(df: DataFrame, key: str | Sequence[str], value: str, total: str = "total") -> DataFrame:
    """64-bit sum of ``value`` per key; an overflowing sum fails the job."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(checked_sum(value).alias(total))


def count_tokens(df: DataFrame, col: str = "line", sep: str = " ", by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each distinct token (exact bytes, empty token included).

    Returns ``(*by, word, cnt)``; the empty token is counted like any other.
    """
    return tokenize(df, col, sep, keep=by).groupBy(*by, "word").agg(F.count(F.lit(1)).alias("cnt"))


def last_per_key(df: DataFrame, key: str | Sequence[str], values: Sequence[str], order: Column) -> DataFrame:
    """Keep the values of the row with the greatest ``order`` per key.

    Used for "the last line in file order wins": pass the line position as
    ``order``. ``max_by`` keeps a deterministic row, unlike ``dropDuplicates``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    last = F.max_by(F.struct(*values), order).alias("_last")
    return df.groupBy(*keys).agg(last).select(*keys, *[F.col(f"_last.{v}").alias(v) for v in values])
