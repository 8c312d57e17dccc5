"""Search index, spelling mistakes and exam reports, on small made-up lines."""

import glob
import random
import re
import statistics
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest

from linecraft.operators.ranking import medians
from linecraft.plans import essays, scores
from linecraft.session import fresh_folder

LINES = "line_id bigint, file_path string, line_no bigint, arrived_at timestamp, line string"


def folder(spark, **tables):
    root = tempfile.mkdtemp(prefix="linecraft-reports-", dir="/tmp")
    for name, lines in tables.items():
        rows = [(i, f"/landing/{name}", i, None, line) for i, line in enumerate(lines)]
        spark.createDataFrame(rows, LINES).write.parquet(f"{root}/{name}.parquet")
    return root


def one_edit(a, b):
    """Whether two words are one edit apart, by trying all edits."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    short, long = sorted((a, b), key=len)
    if len(short) < len(long):
        return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))
    wrong = [i for i in range(len(a)) if a[i] != b[i]]
    return len(wrong) == 1 or (len(wrong) == 2 and wrong[1] == wrong[0] + 1 and a[wrong[0]] == b[wrong[1]] and a[wrong[1]] == b[wrong[0]])


@pytest.mark.parametrize("times", [3, 100])
def test_misspellings_equal_a_comparison_of_all_pairs(spark, times):
    rng = random.Random(times)
    words = list({"".join(rng.choices("abé日𝒳", k=rng.randrange(1, 6))) for _ in range(300)}) + ["x" * 3000, "x" * 2999, "aabb" * 200, "aabb" * 199 + "abab"]
    lines = [" ".join([w] * rng.choice([1, 1, 2, 5, 30, 300, 301])) for w in words] + [None, "", "-- 1"]
    counts = Counter(w for line in lines for w in re.findall(r"[^\W\d_]+", line or ""))
    want = set()
    for word, n in counts.items():
        meant = [(-m, other.encode(), other) for other, m in counts.items() if m >= times * n and one_edit(word, other)]
        if meant:
            m, _, other = min(meant)
            want.add((word, n, other, -m))
    frame = spark.createDataFrame([(line,) for line in lines], "line string")
    assert set(map(tuple, essays.misspellings(frame, times).collect())) == want and len(want) > 20


def test_index_lookup_skips_other_words(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(4000)]
    root = folder(spark, essay_lines=[f"{w} The, the {w}" for w in words] + [None, "Élan élan"])
    index = fresh_folder(spark, "index")
    essays.essay_search_index(spark, root, index)
    (row,) = essays.find_word(spark, index, "ÉLAN").collect()
    assert tuple(row) == ("élan", "/landing/essay_lines", 2, [4001])
    assert essays.find_word(spark, index, "the").first().cnt == 8000
    plan = essays.find_word(spark, index, words[0])._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(word), EqualTo(word" in plan
    ranges = []
    for path in glob.glob(f"{index.removeprefix('file:')}/part-*"):
        held = pq.read_table(path, columns=["word"])["word"].to_pylist()
        ranges += [(held[0].encode(), held[-1].encode())] if held else []
        assert held == sorted(held, key=str.encode)
    ranges.sort()
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_medians_of_even_and_odd_groups(spark):
    rng = random.Random(9)
    rows = [(g, rng.randrange(-5, 6), rng.randrange(1, 4)) for g in "abcdefgh" for _ in range(rng.randrange(1, 9))]
    got = medians(spark.createDataFrame(rows, "g string, v bigint, n bigint"), "g", "v", "n").collect()
    assert {r.g: r["median"] for r in got} == {g: statistics.median([v for h, v, n in rows if h == g for _ in range(n)]) for g in "abcdefgh"}


def test_progress_compares_with_the_exam_before(spark):
    lines = ["T9-1-7,50", "T9-1-8,60", "T9-1-7,70", "T10-1-7,5", "T10-1-8,5", "T10-1-9,4", "T10-2-7,1", "X,1", "T1-a-7,1", f"T{10**20}-1-7,1", "T1-1-7", None]
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in scores.exam_progress(spark, folder(spark, score_lines=lines)).collect()}
    third = pytest.approx(1 / 3)
    assert rows == {(9, 1, "7"): (70, 0.5, None), (9, 1, "8"): (60, 0.0, None), (10, 1, "7"): (5, third, 0.5), (10, 1, "8"): (5, third, 0.0), (10, 1, "9"): (4, 0.0, None), (10, 2, "7"): (1, 0.0, third)}


def test_words_are_counted_within_their_line(spark):
    lines = [("a", 1, "to Be, or not to be to"), ("a", 1, "to"), ("b", 2, " ,"), ("b", 3, ""), ("b", 4, None)]
    words = essays.line_words(spark.createDataFrame(lines, "file_path string, line_no bigint, line string"))
    assert sorted(tuple(r) for r in words.collect()) == [
        ("a", 1, "be", 2), ("a", 1, "not", 1), ("a", 1, "or", 1), ("a", 1, "to", 1), ("a", 1, "to", 3)]
    plan = words._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "Exchange" not in plan
