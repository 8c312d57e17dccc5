"""Laws between jobs, independence from input splitting, and plan shape."""

import os
import tempfile

import pytest

from linecraft.plans import lookup, scores
from linecraft.sources import read_numbered_lines


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_parallel_sort_equals_single_file_sort(spark, sf001):
    single = sorted(tuple(r) for r in scores.global_sort(spark, sf001).collect())
    spread = sorted(tuple(r) for r in scores.sort_parallel_total(spark, sf001, files=5).collect())
    assert single == spread


def test_bands_reversed_give_the_global_order(spark, sf001):
    bands = scores.banded_sort(spark, sf001).collect()
    ordered = [r.line for r in sorted(bands, key=lambda r: (-r.band, r.pos))]
    overall = [r.line for r in sorted(scores.global_sort(spark, sf001).collect(), key=lambda r: r.pos)]
    assert ordered == overall


def test_sort_is_a_permutation_of_kept_lines(spark, sf001):
    kept = scores.valid_scores(scores.score_lines(spark, sf001)).select("line")
    sorted_lines = scores.global_sort(spark, sf001).select("line")
    assert sorted(r.line for r in kept.collect()) == sorted(r.line for r in sorted_lines.collect())


def test_lookup_rows_account_for_every_record(spark, sf001):
    emitted = lookup.lookup_join(spark, sf001).count()
    rejected = lookup.lookup_join_rejects(spark, sf001).count()
    total = spark.read.parquet(f"{sf001}/exam_record_lines.parquet").count()
    assert emitted + rejected == total


@pytest.mark.parametrize("max_bytes", ["1k", "64k"])
def test_line_numbers_do_not_depend_on_splits(spark, max_bytes):
    folder = tempfile.mkdtemp(prefix="linecraft-numbers-", dir="/tmp")
    for part in range(3):
        with open(os.path.join(folder, f"part-{part:05d}.txt"), "w", encoding="utf-8") as out:
            out.write("".join(f"{part},{i},{'x' * (i % 17)}\n" for i in range(2000)))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", max_bytes)
    try:
        got = read_numbered_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(got) == 6000
    for r in got:
        part, i, _ = r.line.split(",")
        assert r.pos == int(part) * 2000 + int(i) + 1


def test_scans_read_only_needed_columns(spark, sf001):
    df = scores.score_label_totals(spark, sf001)
    df.collect()
    plan = plan_text(df)
    assert "ReadSchema: struct<line:string>" in plan


def test_lookup_join_broadcasts_names(spark, sf001):
    roster = spark.read.parquet(f"{sf001}/roster_lines.parquet")
    recs = spark.read.parquet(f"{sf001}/exam_record_lines.parquet").select("line")
    rows = lookup.lookup_rows(recs, lookup.roster_entries(roster))
    rows.collect()
    plan = plan_text(rows)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
