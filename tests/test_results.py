"""Typed results, transcripts, keywords, audits and the refreshed table, on small made-up lines."""

import math
import random
import re
import tempfile
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from linecraft.operators.changes import value_changes
from linecraft.operators.ranking import value_places
from linecraft.plans import essays, fairness

LINES = "line_id bigint, file_path string, line_no bigint, arrived_at timestamp, line string"


def folder(spark, **tables):
    root = tempfile.mkdtemp(prefix="linecraft-results-", dir="/tmp")
    for name, rows in tables.items():
        spark.createDataFrame(rows, LINES).write.parquet(f"{root}/{name}.parquet")
    return root


def test_places_within_one_large_group(spark):
    rng = random.Random(4)
    rows = [("hot", rng.randrange(-20_000, 20_000)) for _ in range(30_000)] + [("b", 5), ("b", 5), ("b", 7), ("b", None), (None, 1)]
    placed = value_places(spark.createDataFrame(rows, "subject string, score bigint"), "subject", "score")
    want = {}
    for group in ("hot", "b"):
        scores = sorted((s for g, s in rows if g == group and s is not None), reverse=True)
        want |= {(group, s): i + 1 for i, s in reversed(list(enumerate(scores)))}
    assert {(r.subject, r.score): r.place for r in placed.collect()} == want


def test_one_large_group_is_ranked_by_many_tasks(spark, monkeypatch):
    from linecraft.operators import ranking

    written = []
    monkeypatch.setattr(ranking, "materialize", lambda df, name: written.append(df) or df)
    rows = spark.range(200_000).select(F.lit("hot").alias("subject"), F.xxhash64("id").alias("score"))
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        value_places(rows, "subject", "score")
        sizes = [r["count"] for r in written[0].groupBy("_range").count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert len(sizes) == 8 and max(sizes) < 60_000


def test_keywords_equal_a_plain_count(spark):
    rng = random.Random(8)
    stock = ["the", "Été", "éa", "学校", "don't", "a1b", "ZZ", *(f"w{chr(97 + i)}" for i in range(26))]
    rows = [(i, f"/e/{i % 7}", i, None, " ".join(rng.choices(stock, k=12)) + " the") for i in range(70)]
    rows += [(90, "/e/none", 1, None, None), (91, "/e/signs", 1, None, "12 -- 3")]
    counts, files = {}, Counter()
    for _, path, _, _, line in rows:
        words = re.findall(r"[^\W\d_́][^\W\d_]*(?:́[^\W\d_]*)*", (line or "").lower())
        counts.setdefault(path, Counter()).update(words)
    for found in counts.values():
        files.update(found.keys())
    want = []
    for path, found in counts.items():
        weighed = sorted((-round(n * math.log(len(counts) / files[w]), 6), w.encode(), n) for w, n in found.items())
        want += [(path, i + 1, w.decode(), n, -weight) for i, (weight, w, n) in enumerate(weighed[:10])]
    got = essays.keywords(spark.createDataFrame(rows, LINES))
    assert sorted(map(tuple, got.collect())) == sorted(want)
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan, "each task should keep only the best words of a file"


# Made-up deliveries of four months: names are corrected, hidden, brought back and given late.
MONTHS = {
    "2026-04": (["1,Ann", "2,Ben", "3, ", "6,Flo"], ["1,math,50", "2,art,60", "2,art,60", "3,art,70", "4,pe,80", "6,pe,1"]),
    "2026-05": (["1,Anna", "4,Di", "6, "], ["1,pe,55", "5,pe,90"]),
    "2026-06": (["2, ", "3,Cy", "6,Flo", "1,Anna"], ["2,math,65"]),
    "2026-07": (["2,Ben"], ["7,x"]),
}


def deliveries(spark, until="9999"):
    roster, records = [], []
    for month, (names, lines) in MONTHS.items():
        if month <= until:
            at = datetime.fromisoformat(f"{month}-15 12:00:00")
            roster += [(len(roster) + i, f"/s/{month}", i, at, line) for i, line in enumerate(names)]
            records += [(len(records) + i, f"/r/{month}", i, at, line) for i, line in enumerate(lines)]
    return folder(spark, roster_lines=roster, exam_record_lines=records + records[:1])


def test_changes_of_one_very_frequent_key(spark):
    rng = random.Random(8)
    rows = [("hot", i, rng.choice("ab")) for i in range(20_000)] + [("b", 1, "x"), ("b", 2, "x"), ("b", 3, "y"), ("c", 1, "z"), (None, 1, "z")]
    expected, last, number = [], {}, Counter()
    for key, at, value in rows:
        if last.get(key, value) != value:
            number[key] += 1
            expected.append((key, at, last[key], value, number[key]))
        last[key] = value
    rng.shuffle(rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that the key spans several ranges
    try:
        changes = value_changes(spark.createDataFrame(rows, "key string, at int, value string"), "key", "value", ["at"])
        assert sorted(tuple(r) for r in changes.select("key", "at", "old_value", "value", "change_no").collect()) == sorted(expected)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("groups", [1, 3])
def test_fair_scores_equal_a_direct_solution(spark, groups):
    # Made-up results; with several groups, students of one never meet the subjects of another.
    rng = random.Random(groups)
    rows = [(f"s{i % 60}", f"{i % 60 % groups}-{rng.randrange(6)}", rng.randrange(101)) for i in range(500)] + [("once", "rare", 0)] + [("s1", "1-0", 90)] * 200
    names = sorted({("student", r[0]) for r in rows} | {("subject", r[1]) for r in rows})
    design = np.zeros((len(rows) + len(names), 1 + len(names)))
    for i, (student, subject, _) in enumerate(rows):
        design[i, [0, 1 + names.index(("student", student)), 1 + names.index(("subject", subject))]] = 1
    design[len(rows) :, 1:] = np.eye(len(names))
    best = np.linalg.lstsq(design, np.array([r[2] for r in rows] + [0] * len(names), float), rcond=None)[0]
    got = fairness.fair_scores(spark.createDataFrame(rows, "student_number string, subject string, score bigint")).collect()
    counts = Counter(("student", r[0]) for r in rows) + Counter(("subject", r[1]) for r in rows)
    assert {(r.kind, r.name): r.n_results for r in got} == counts and len(got) == len(names)
    assert [r.fair_score for r in sorted(got, key=lambda r: (r.kind, r.name))] == pytest.approx(best[0] + best[1:], rel=1e-6)


def test_fair_scores_without_results(spark):
    assert fairness.fair_scores(spark.createDataFrame([], "student_number string, subject string, score bigint")).count() == 0
