"""Equi-joins of keyed lines and the last-value lookup join.

Strategy: a side is broadcast only after it has been written once and its
size measured within a byte limit. Otherwise both sides are shuffled on the
key, and the keys that hold a large share of the large side are first found
with a partial aggregate and split into cells, so each of them is joined by many
tasks instead of one, and no side is copied more than the sizes ask for. Adaptive execution stays on and may still turn a small side into a
broadcast or split a skewed partition at run time.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linecraft.functions import is_blank
from linecraft.operators.aggregates import last_per_key
from linecraft.session import BROADCAST_LIMIT_BYTES, fresh_folder
from linecraft.sources.text import LEFT_TAG, RIGHT_TAG

# Per-row overhead added to the string bytes when a side is measured.
ROW_OVERHEAD_BYTES = 48


def measured_bytes(df: DataFrame) -> int:
    """Approximate in-memory size of ``df``: string bytes plus a per-row overhead."""
    widths = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in df.columns]
    total = widths[0]
    for width in widths[1:]:
        total = total + width
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(total).alias("bytes")).first()
    return int(row["n"]) * ROW_OVERHEAD_BYTES + int(row["bytes"] or 0)


def materialize(df: DataFrame, name: str = "table", partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage in a single job: a result that is measured, sampled
    or read several times is computed once, and a lost executor re-reads the
    written files instead of recomputing upstream stages. With ``partition_by``
    a filter on those columns reads only the files of the values it keeps.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    if partition_by:
        df.write.partitionBy(*partition_by).parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


def broadcast_if_small(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """``df`` with a broadcast hint when its measured size is within the limit."""
    return F.broadcast(df) if measured_bytes(df) <= limit_bytes else df


# A key whose rows make up at least this share of the large side is hot.
HOT_KEY_SHARE = 0.01
# Share of the large side's rows sampled to find hot keys.
HOT_KEY_SAMPLE = 0.01
# Sampled rows a key needs before its share is trusted.
HOT_KEY_MIN_SAMPLED = 20


def hot_keys(df: DataFrame, key: str, share: float = HOT_KEY_SHARE, fraction: float = HOT_KEY_SAMPLE) -> dict:
    """Keys holding at least ``share`` of a seeded sample of ``df``'s rows, with their estimated rows.

    Only the sample (``fraction`` of the rows, the same rows on a retried
    task) is grouped, so finding hot keys costs a scan but no large shuffle.
    At most ``1 / share`` keys can qualify, which bounds what reaches the
    driver. A key that the sample misses or wrongly includes only changes how
    the join is planned, never its result. When sampling, a key also needs
    :data:`HOT_KEY_MIN_SAMPLED` sampled rows, so small inputs flag nothing.
    """
    sample = df.where(F.col(key).isNotNull())
    least = 1
    if fraction < 1.0:
        sample = sample.sample(fraction=fraction, seed=17)
        least = HOT_KEY_MIN_SAMPLED
    counts = sample.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).persist()
    try:
        total = counts.agg(F.sum("_n")).first()[0]
        if not total:
            return {}
        hot = counts.where(F.col("_n") >= F.lit(max(share * total, least)))
        return {row[key]: row["_n"] / fraction for row in hot.collect()}
    finally:
        counts.unpersist()


def _by_key(key: str, values: dict) -> Column:
    """The number given for a row's key, or 1."""
    chosen = F.lit(1)
    for value in sorted(set(values.values()) - {1}):
        chosen = F.when(F.col(key).isin([k for k, v in values.items() if v == value]), value).otherwise(chosen)
    return chosen


def split_hot_rows(
    small: DataFrame, large: DataFrame, key: str, hot: dict, cells: int, copy_large: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Both sides with a ``_cell`` so that equal (key, cell) pairs are the pairs of equal keys.

    The pairs of a hot key form a rectangle, small rows by large rows, which is
    cut into at most ``cells`` cells of about square shape. A row belongs to one
    strip by a hash of its columns and is copied once per cell of that strip. A
    key that is hot on both sides is thus copied about sqrt(cells) times on
    each; one with few small rows has only those copied. Without ``copy_large``
    only small rows are copied.
    """
    partners = {}
    if copy_large:
        counts = small.where(F.col(key).isin(list(hot))).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        partners = {row[key]: row["_n"] for row in counts.collect()}
    small_strips = {k: min(cells, max(1, round(math.sqrt(cells * partners.get(k, 0) / n)))) for k, n in hot.items()}
    large_strips = {k: max(1, cells // n) for k, n in small_strips.items()}
    rows, columns = _by_key(key, small_strips), _by_key(key, large_strips)

    def strip(side: DataFrame, strips: Column) -> Column:
        return F.pmod(F.xxhash64(*[F.col(c) for c in side.columns]), strips)

    in_row, in_column = strip(small, rows), strip(large, columns)
    copies = F.explode(F.transform(F.sequence(F.lit(0), columns - 1), lambda i: in_row * columns + i))
    if max(small_strips.values()) > 1:
        in_column = F.explode(F.transform(F.sequence(F.lit(0), rows - 1), lambda i: i * columns + in_column))
    return small.withColumn("_cell", copies), large.withColumn("_cell", in_column)


def skew_join(
    small: DataFrame,
    large: DataFrame,
    key: str,
    share: float = HOT_KEY_SHARE,
    salt_buckets: int | None = None,
    how: str = "inner",
    fraction: float = HOT_KEY_SAMPLE,
) -> DataFrame:
    """Equi-join (``inner``, or ``left`` keeping all of ``large``) that splits hot keys.

    The pairs of each key that is hot in ``large`` (see :func:`hot_keys`) are
    spread over up to ``salt_buckets`` shuffle partitions (the shuffle partition
    count by default) by :func:`split_hot_rows`. Other keys join as usual, in
    the same single shuffled join.
    """
    hot = hot_keys(large, key, share, fraction)
    if not hot:
        return large.join(small, key, how) if how == "left" else small.join(large, key, how)
    cells = salt_buckets or int(large.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lhs, rhs = split_hot_rows(small, large, key, hot, cells, copy_large=how == "inner")
    if how == "left":
        return rhs.join(lhs, [key, "_cell"], "left").drop("_cell")
    return lhs.join(rhs, [key, "_cell"], how).drop("_cell")


def join_pairs(
    left: DataFrame,
    right: DataFrame,
    key: str = "key",
    left_cols: dict[str, str] | None = None,
    right_cols: dict[str, str] | None = None,
    broadcast_left: bool = False,
    split_hot_keys: bool = True,
) -> DataFrame:
    """Inner equi-join giving one row per pair of rows with equal keys.

    A key with m left and n right rows gives m x n rows; duplicates stay and
    unmatched rows vanish. NULL keys never match. ``left_cols`` and
    ``right_cols`` map output names to input columns. With
    ``split_hot_keys`` the right side's hot keys go through
    :func:`skew_join`.
    """
    left_cols = left_cols or {"left_line": "line"}
    right_cols = right_cols or {"right_line": "line"}
    lhs = left.select(F.col(key), *[F.col(src).alias(dst) for dst, src in left_cols.items()])
    rhs = right.select(F.col(key), *[F.col(src).alias(dst) for dst, src in right_cols.items()])
    if broadcast_left:
        return F.broadcast(lhs).join(rhs, key, "inner")
    if split_hot_keys:
        return skew_join(lhs, rhs, key)
    return lhs.join(rhs, key, "inner")


def join_tagged(df: DataFrame, key: str = "key", tag: str = "tag", line: str = "line") -> DataFrame:
    """Join tag-1 rows with tag-2 rows of one mixed input: ``(key, left_line, right_line)``.

    The input is read once and written by tag; each side reads its own files.
    """
    sides = materialize(df.select(key, tag, line), "tagged-lines", [tag])
    left = sides.where(F.col(tag) == LEFT_TAG)
    right = sides.where(F.col(tag) == RIGHT_TAG)
    return join_pairs(left, right, key, {"left_line": line}, {"right_line": line})


def current_values(entries: DataFrame, order: Column, key: str = "key", value: str = "name") -> DataFrame:
    """The value of each key's last entry by ``order``: ``(key, value)``."""
    return last_per_key(entries, key, [value], order)


def usable_names(names: DataFrame, name: str = "name") -> DataFrame:
    """Drop keys whose current name is blank; a blank last name hides an earlier good one."""
    return names.where(~is_blank(name))


def enrich(
    records: DataFrame,
    names: DataFrame,
    key: str = "key",
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
    how: str = "inner",
) -> DataFrame:
    """Join records (``inner`` or ``left``) with a one-row-per-key name table.

    The name table is materialized and measured first; within the limit it is
    broadcast, so the records are not shuffled at all. Beyond it both sides
    are shuffled and hot record keys are salted (:func:`skew_join`).
    """
    return join_names(records, materialize(names), key, limit_bytes, how)


def join_names(
    records: DataFrame, names: DataFrame, key: str, limit_bytes: int = BROADCAST_LIMIT_BYTES, how: str = "inner"
) -> DataFrame:
    """:func:`enrich` with a name table that is already written."""
    if measured_bytes(names) <= limit_bytes:
        return records.join(F.broadcast(names), key, how)
    return skew_join(names, records, key, how=how)
