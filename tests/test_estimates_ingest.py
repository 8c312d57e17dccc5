"""Frequent and distinct token estimates, and folder ingest, on made-up inputs."""

import gzip
import os
import random
import tempfile
from collections import Counter

from linecraft.operators import tokenize
from linecraft.operators.sketches import distinct_tokens, frequent_tokens


def _lines(n_lines, seed):
    rng = random.Random(seed)
    vocab = [f"w{i}" for i in range(3000)]
    weights = [1.0 / (i + 1) for i in range(len(vocab))]
    out = []
    for _ in range(n_lines):
        out.append(" ".join(rng.choices(vocab, weights, k=rng.randint(0, 12))))
    out += ["", "   ", " lead", "a  b", "trail  "]
    return out


def _exact(lines):
    counts = Counter()
    for line in lines:
        stripped = line.rstrip(" ")
        if line == "":
            counts[""] += 1
        elif stripped:
            counts.update(stripped.split(" "))
    return counts


def test_frequent_tokens_bounds(spark):
    lines = _lines(6000, 7)
    df = spark.createDataFrame([(line,) for line in lines], "line string").repartition(8)
    exact = _exact(lines)
    total = sum(exact.values())
    top = frequent_tokens(df, k=100, capacity=300).collect()
    assert len(top) == 100
    error = total / 301
    for r in top:
        assert exact[r.word] <= r.est_cnt <= exact[r.word] + error
    c100 = sorted(exact.values(), reverse=True)[99]
    assert {w for w, c in exact.items() if c > c100 + 2 * error} <= {r.word for r in top}


def test_frequent_tokens_fewer_than_k(spark):
    df = spark.createDataFrame([("a b a",), ("",), (None,)], "line string")
    got = {r.word: r.est_cnt for r in frequent_tokens(df, k=100).collect()}
    assert got == {"a": 2, "b": 1, "": 1}


def test_distinct_tokens_close(spark):
    rows = [(f"g{i % 3}", line) for i, line in enumerate(_lines(9000, 11))]
    df = spark.createDataFrame(rows, "folder string, line string")
    est = {r.folder: r.est_distinct for r in distinct_tokens(tokenize(df, "line", " ", keep=["folder"]), ["folder"]).collect()}
    truth = {g: len(_exact([l for f, l in rows if f == g])) for g in ("g0", "g1", "g2")}
    truth["all"] = len(_exact([l for _, l in rows]))
    assert set(est) == set(truth)
    for key, n in truth.items():
        assert abs(est[key] - n) <= 0.02 * n
