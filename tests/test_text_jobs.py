"""The six text jobs run from the command line on small text files.

Inputs are written as real files and outputs are read back from the written
part files in name order, so the tests check the exact bytes and order.
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from linecraft.sinks import write_key_values, write_sorted_lines
from linecraft.sinks.text import MAX_ORDERED_FILES, _ordered_partitions, _sorted_values
from linecraft.sources import read_key_values, read_lines


@pytest.fixture()
def workdir():
    # A fresh folder whose path holds no 'stu', so only the student folder is tagged left.
    return tempfile.mkdtemp(prefix="linecraft-jobs-", dir="/tmp")


def write_file(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
        out.write("".join(line + "\n" for line in lines))


def read_output(folder):
    lines = []
    for name in sorted(os.listdir(folder)):
        if name.startswith(("_", ".")) or not name.startswith("part-"):
            continue
        with open(os.path.join(folder, name), encoding="utf-8", newline="") as src:
            lines.extend(src.read().split("\n")[:-1])
    return lines


# Made-up score, student and record lines for the tests below.
SCORES = ["a,5", "b,100", "c,34", "d,33", "e,68", "f,67", "g,250", "h,-33", "i,5", "j,+7", ",9", "k,12,,",
          "l", "m,", "n,1,2", "o,,3", ""]
SORTED = ["g,250", "b,100", "e,68", "f,67", "c,34", "d,33", "k,12,,", ",9", "j,+7", "a,5", "i,5", "h,-33"]
BANDS = [["d,33", "k,12,,", ",9", "j,+7", "a,5", "i,5", "h,-33"], ["f,67", "c,34"], ["g,250", "b,100", "e,68"]]


def test_single_file_appends_ranges_that_were_sorted_apart(spark, workdir):
    lines = spark.range(20_000).select(F.concat(F.lit("x\r,"), F.xxhash64("id").cast("string")).alias("line"), F.xxhash64("id").alias("k"))
    write_sorted_lines(lines, f"{workdir}/out", [F.col("k").desc()], files=1)
    (name,) = [n for n in os.listdir(f"{workdir}/out") if n.startswith("part-")]
    with open(f"{workdir}/out/{name}", encoding="utf-8", newline="\n") as handle:
        keys = [int(line.removeprefix("x\r,")) for line in handle]
    assert len(keys) == 20_000
    assert keys == sorted(keys, reverse=True)


@pytest.mark.parametrize("partitions", [None, 3])
def test_sorted_lines_are_put_together_after_the_shuffle(spark, partitions):
    pairs = spark.createDataFrame([("b", "x"), ("a", "z"), ("a", "y")], "left string, right string")
    lines = _sorted_values(pairs, [F.col("left"), F.col("right")], F.concat_ws("\t", "left", "right"), partitions)
    assert [r.value for r in lines.collect()] == ["a\ty", "a\tz", "b\tx"]
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("concat_ws") == 1 and plan.index("concat_ws") < plan.index("Sort [")


STUDENTS = ["1,Ann", "2,Bo", "2,Bob", "3,Cy", "10,Di", ",NoKey"]
RECORDS = ["1,math,90", "1,art,70", "2,math,55", "2,art,60", "01,math,10", "4,math,80", "10,art,65", ",art,1"]
PAIRS = [",NoKey\t,art,1", "1,Ann\t1,art,70", "1,Ann\t1,math,90", "10,Di\t10,art,65",
         "2,Bo\t2,art,60", "2,Bo\t2,math,55", "2,Bob\t2,art,60", "2,Bob\t2,math,55"]


LOOKUP = ["1,Ann", "2,Bo", "2,Bob", "3,Cy", "3, ", "4,,Di", "5,Ed", "5,", "6", "10,Flo,extra"]
PROBE = ["2,math,55", "1,math,90", "1,math,90", "3,art,70", "4,,art,,60", "5,art,1,extra", "6,art,2", "9", "10,art,65"]
ENRICHED = ["1,Ann,math,90", "1,Ann,math,90", "10,Flo,art,65", "2,Bob,math,55", "4,Di,art,60", "5,Ed,art,1"]


def test_key_values_round_trip_unquoted(spark, workdir):
    # Made-up keys holding quotes, tabs, spaces, commas and a leading zero.
    rows = [('"quoted"', 3), ("tab\tinside", 1), (" lead", 2), ("a,b", 5), ("", 7), ("0123", 4)]
    df = spark.createDataFrame(rows, "key string, n bigint")
    write_key_values(df, f"{workdir}/kv", "key", "n")
    assert sorted(read_output(f"{workdir}/kv")) == sorted(f"{k}\t{n}" for k, n in rows)
    back = {(r.key, int(r.value)) for r in read_key_values(spark, f"{workdir}/kv").collect()}
    assert back == set(rows)


def test_too_many_ordered_files_are_refused(spark):
    df = spark.range(3)
    assert _ordered_partitions(df, MAX_ORDERED_FILES) == 99_999
    with pytest.raises(ValueError, match="250000 ordered files"):
        _ordered_partitions(df, 250_000)


def test_paths_with_spaces_are_decoded(spark, workdir):
    write_file(f"{workdir}/in/a b+c", "stu 1.txt", ["x"])
    assert [r.file_path.endswith("/in/a b+c/stu 1.txt") for r in read_lines(spark, f"{workdir}/in").collect()] == [True]
