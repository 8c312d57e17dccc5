"""Exact places of values within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linecraft.operators.joins import materialize


def value_places(rows: DataFrame, group: str, value: str, times: str | None = None) -> DataFrame:
    """``(group, value, n, place)``: how many rows have the value, and 1 plus how many of the group have a higher one.

    A row stands for as many as its column ``times`` says, if given.

    Equal values share a place. Values are tallied first, so only different ones
    are ordered. These are dealt out by range over all groups; each range is
    summed by itself and starts from the sum of the group's earlier ranges, so a
    group with very many different values is spread over many tasks. Rows
    without a group or value have no place.
    """
    tallies = rows.where(F.col(group).isNotNull() & F.col(value).isNotNull()).groupBy(group, value).agg(
        (F.sum(times) if times else F.count(F.lit(1))).alias("n")
    )
    ranges = tallies.repartitionByRange(F.col(group), F.col(value).desc()).withColumn("_range", F.spark_partition_id())
    # Written once, as ranges that are computed again could be cut elsewhere.
    ranges = materialize(ranges, "value-ranges")
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    higher = Window.partitionBy(group, "_range").orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.groupBy(group, "_range").agg(F.sum("n").alias("_n"))
    offsets = sums.select(group, "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    placed = ranges.withColumn("_higher", F.coalesce(F.sum("n").over(higher), F.lit(0))).join(offsets, [group, "_range"])
    return placed.select(group, value, "n", (F.col("_before") + F.col("_higher") + 1).alias("place"))


def medians(rows: DataFrame, group: str, value: str, times: str | None = None) -> DataFrame:
    """``(group, median)``: the middle value of each group, or the mean of the middle two, by :func:`value_places`."""
    places = value_places(rows, group, value, times)
    total = places.groupBy(group).agg(F.sum("n").alias("_total"))
    last = F.col("place") + F.col("n") - 1
    low, high = (F.call_function("div", F.col("_total") + i, F.lit(2)) for i in (1, 2))
    middle = places.join(total, group).where((F.col("place") <= high) & (last >= low))
    # One value covers both middle places, or each of two covers one.
    return middle.groupBy(group).agg(F.avg(F.col(value).cast("double")).alias("median"))
