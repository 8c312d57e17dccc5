"""Changes of a value along the rows of a key, for keys of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linecraft.operators.joins import materialize


def value_changes(rows: DataFrame, key: str, value: str, order: Sequence[str]) -> DataFrame:
    """The rows whose ``value`` differs from that of the key's row before, with ``old_value`` and ``change_no`` from 1.

    ``value`` is never NULL, and ``order`` tells rows with different values apart.
    Rows are dealt out by range over all keys. Each range is compared by itself
    and starts from the last value, and the number of changes, of the key's
    earlier ranges, so a key with very many rows is spread over many tasks.
    """
    ranges = rows.repartitionByRange(key, *order).withColumn("_range", F.spark_partition_id())
    # Written once, as ranges that are computed again could be cut elsewhere.
    ranges = materialize(ranges, "row-ranges")
    in_range = Window.partitionBy(key, "_range").orderBy(*order)
    by_range = Window.partitionBy(key).orderBy("_range")
    ends = ranges.groupBy(key, "_range").agg(F.max_by(value, F.struct(*order)).alias("_end"))
    carried = ends.select(key, "_range", F.lag("_end").over(by_range).alias("_carried"))
    compared = ranges.withColumn("_before", F.lag(value).over(in_range)).join(carried, [key, "_range"])
    changes = compared.withColumn("old_value", F.coalesce("_before", "_carried")).where(F.col("old_value") != F.col(value))
    changes = materialize(changes.drop("_before", "_carried"), "changes")
    counts = changes.groupBy(key, "_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = F.sum("_n").over(by_range.rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(key, "_range", F.coalesce(earlier, F.lit(0)).alias("_offset"))
    numbered = changes.withColumn("_place", F.row_number().over(in_range)).join(offsets, [key, "_range"])
    return numbered.withColumn("change_no", F.col("_offset") + F.col("_place")).drop("_range", "_offset", "_place")
