"""Join operators on small made-up rows, including one key that holds most rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from linecraft.operators import join_pairs, join_tagged
from linecraft.operators.joins import enrich, hot_keys, skew_join, split_hot_rows


@pytest.fixture(scope="module")
def sides(spark):
    # Made-up students and records; key 'hot' holds most records, '01' and '1' differ.
    left = spark.createDataFrame(
        [("hot", "hot,A"), ("hot", "hot,B"), ("1", "1,Ann"), ("01", "01,Zed"), ("", ",Blank"), ("3", "3,Cy")],
        "key string, line string",
    )
    right_rows = [("hot", f"hot,math,{i}") for i in range(400)]
    right_rows += [("1", "1,art,5"), ("1", "1,art,5"), ("01", "01,math,7"), ("", ",x,1"), ("9", "9,none,0"), (None, "n")]
    right = spark.createDataFrame(right_rows, "key string, line string")
    return left, right


def _pairs(df):
    return Counter(tuple(r) for r in df.select("key", "left_line", "right_line").collect())


def test_salted_plan_has_one_join(sides):
    left, right = sides
    plan = skew_join(left, right, "key", share=0.1, fraction=1.0)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1


def test_hot_keys_found(sides):
    _, right = sides
    assert hot_keys(right, "key", 0.5, fraction=1.0) == {"hot": 400}
    assert set(hot_keys(right, "key", 0.001, fraction=1.0)) == {"hot", "1", "01", "", "9"}
    assert list(hot_keys(right, "key", 0.5, fraction=0.2)) == ["hot"]


def test_pairs_equal_plain_join(sides):
    left, right = sides
    plain = left.withColumnRenamed("line", "left_line").join(right.withColumnRenamed("line", "right_line"), "key")
    split = join_pairs(left, right)
    assert _pairs(split) == _pairs(plain)
    assert sum(_pairs(split).values()) == 2 * 400 + 2 + 1 + 1


def test_salted_hot_keys_equal_plain_join(sides):
    left, right = sides
    lhs = left.withColumnRenamed("line", "left_line")
    rhs = right.withColumnRenamed("line", "right_line")
    salted = skew_join(lhs, rhs, "key", share=0.1, salt_buckets=7, fraction=1.0)
    assert _pairs(salted) == _pairs(lhs.join(rhs, "key"))


def test_salted_left_join_keeps_every_large_row(sides):
    left, right = sides
    names = left.where("key <> 'hot' OR line = 'hot,A'").withColumnRenamed("line", "left_line")
    rhs = right.withColumnRenamed("line", "right_line")
    got = skew_join(names, rhs, "key", share=0.1, salt_buckets=5, how="left", fraction=1.0)
    expected = rhs.join(names, "key", "left")
    assert _pairs(got) == _pairs(expected)
    assert got.count() == right.count()


def test_enrich_without_broadcast_splits_hot_keys(spark, sides):
    _, right = sides
    names = spark.createDataFrame([("hot", "Walk In"), ("1", "Ann")], "key string, name string")
    got = enrich(right, names, "key", limit_bytes=0)
    assert Counter(r.key for r in got.collect()) == Counter({"hot": 400, "1": 2})


def test_lookup_plan_broadcasts_and_keeps_records_unshuffled(spark, sides):
    _, right = sides
    names = spark.createDataFrame([("hot", "Walk In")], "key string, name string")
    plan = enrich(right, names, "key")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_hot_key_is_joined_by_several_tasks(spark):
    # Made-up sides: one key holds a third of the large side.
    large_rows = [("hot", f"r{i}") for i in range(3000)] + [(f"k{i % 2000}", f"r{i}") for i in range(6000)]
    large = spark.createDataFrame(large_rows, "key string, right_line string").repartition(8)
    small = spark.createDataFrame([("hot", "A")] + [(f"k{i}", f"n{i}") for i in range(2000)], "key string, left_line string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false",
                "spark.sql.shuffle.partitions": "16"}
    previous = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        joined = skew_join(small, large, "key", share=0.1, fraction=1.0)
        tasks = joined.where("key = 'hot'").select(F.spark_partition_id().alias("p")).distinct().count()
        plain = small.join(large, "key").where("key = 'hot'").select(F.spark_partition_id().alias("p")).distinct().count()
        assert joined.count() == 9000
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
    assert plain == 1
    assert tasks >= 8


def test_key_hot_on_both_sides_is_copied_a_bounded_number_of_times(spark):
    # Made-up sides that share one hot key.
    small = spark.range(900).select(F.lit("hot").alias("key"), F.col("id").alias("left_id"))
    large = spark.range(1000).select(F.lit("hot").alias("key"), F.col("id").alias("right_id"))
    lhs, rhs = split_hot_rows(small, large, "key", {"hot": 1000}, cells=100)
    # Copying one side to every cell would make 900 * 100 rows.
    assert lhs.count() + rhs.count() <= 22 * 1000
    pairs = skew_join(small, large, "key", share=0.1, salt_buckets=100, fraction=1.0)
    assert pairs.count() == 900 * 1000 == pairs.distinct().count()


def test_mixed_input_is_read_once(spark):
    reads = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    # Made-up lines: tag 1 is the left side.
    lines = spark.createDataFrame([("1", 1, "1,Ann"), ("1", 2, "1,art,5"), ("2", 2, "2,art,5")], "key string, tag int, line string")
    pairs = join_tagged(lines.mapInArrow(count, lines.schema))
    assert [tuple(r) for r in pairs.collect()] == [("1", "1,Ann", "1,art,5")]
    assert reads.value == 3
    assert join_tagged(lines.where("false")).count() == 0
