"""Periodic runs against a plain search, and languages on held-out and made-up texts."""

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linecraft.llm import language, repeats


def plain_runs(words):
    """All runs by trying every period at every place."""
    found, n = {}, len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            k = i
            while k + q < n and words[k] == words[k + q]:
                k += 1
            if k > i and k + q - i >= max(6, 4 * q):
                found.setdefault((i, k + q - i), q)
            i = k + 1
    return sorted((s, length, q) for (s, length), q in found.items())


def made_up_texts():
    rng = random.Random(11)
    texts = []
    for _ in range(600):
        words = [rng.choice("abcdefgh"[: rng.randrange(1, 9)]) for _ in range(rng.randrange(40))]
        for _ in range(rng.randrange(4)):
            phrase = [rng.choice("abcXé") for _ in range(rng.randrange(1, 8))]
            words += phrase * rng.randrange(1, 8) + phrase[: rng.randrange(len(phrase))] + rng.choices("abq", k=rng.randrange(3))
        texts.append(rng.choice([" ", "  ", "\t", " \n"]).join(words))
    return texts + [None, "", " ", "a " * 5, "a " * 6, "A a " * 9, "x" * 3000, "\x1ca b\xa0c " * 7]


def test_runs_equal_a_plain_search(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id bigint, text string, runs string")
    for row in repeats.periodic_runs(docs.repartition(3)).collect():
        words = [w.decode() for w in (texts[row.doc_id] or "").encode().split()]
        runs = plain_runs(words)
        assert list(map(tuple, row.runs)) == runs, words
        dropped = {i for s, length, q in runs for i in range(s + q, s + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_long_periods_and_long_texts_take_little_time():
    rng = random.Random(1)
    phrase = [str(rng.randrange(10**9)) for _ in range(50_000)]
    text = " ".join(phrase * 5 + ["end"] + ["x"] * 200_000)
    ((runs, dropped),) = repeats.find_runs(pa.array([text]))
    assert runs == [(0, 250_000, 50_000), (250_001, 200_000, 1)] and dropped.sum() == 200_000 + 199_999


def test_splitting_leaves_only_frequent_words():
    words = "a b c a b c a b c a b c x y a z".split()
    codes = np.array([ord(w) for w in words], np.uint64)
    at, _ = repeats.surviving(codes, np.zeros(len(codes), np.int64))
    assert at.tolist() == list(range(12))


def code_length(text, counts, order=language.ORDER):
    """Code length in bits by plain counts of contexts."""
    content, bits = b" " * order + text.encode(), 0.0
    for i in range(order, len(content)):
        for k in range(order, -1, -1):
            seen = counts[content[i - k : i]]
            total = sum(seen.values()) + len(seen)
            if content[i] in seen:
                bits -= math.log2(seen[content[i]] / total)
                break
            if seen:
                bits -= math.log2(len(seen) / total)
        else:
            bits += 8
    return bits


@pytest.mark.parametrize("max_costs", [language.MAX_COSTS, 60])
def test_code_lengths_equal_plain_counts(spark, max_costs):
    known = [("the cat sat on the mat", "en"), ("then that hat", "en"), ("die katze sass auf der matte", "de"), ("über", "de"), ("le chat", None), (None, "fr")]
    counts = {"en": defaultdict(Counter), "de": defaultdict(Counter)}
    for text, lang in known:
        for i, byte in enumerate((text or "").encode() if lang else b""):
            for k in range(language.ORDER + 1):
                counts[lang][(b" " * language.ORDER + text.encode())[language.ORDER + i - k : language.ORDER + i]][byte] += 1
    texts = ["the hat", "der hut", "ÜBER", "qqq", "", None, "12!", "日本"]
    docs = spark.createDataFrame([(t, "own") for t in texts], "text string, _bits string")
    model = language.fit(spark.createDataFrame(known, "text string, lang string"), max_costs)
    assert (model.parts > 1) == (max_costs < 1000) and model.languages == ["de", "en"]
    rows = {r.text: r for r in language.identify(docs, model).collect()}
    assert len(rows) == len(texts) and rows["ÜBER"]["_bits"] == "own"
    for text in texts:
        if not text or text == "12!":
            assert (rows[text].lang_pred, rows[text].lang_score) == ("und", 0.0)
            continue
        bits = {lang: code_length(text.lower(), c) for lang, c in counts.items()}
        best = min(bits, key=bits.get)
        assert rows[text].lang_pred == best
        assert rows[text].lang_score == pytest.approx(1 / sum(2 ** (bits[best] - b) for b in bits.values()), rel=1e-3)


def test_held_out_languages(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    held_out = F.col("doc_id") % 5 == 0
    found = language.identify(docs.where(held_out), language.fit(docs.where(~held_out)))
    right = found.groupBy("lang").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("share")).collect()
    assert len(right) >= 4 and all(r.share >= 0.95 for r in right)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([("a", None, 1), (None, "en", 2)], "text string, lang string, lang_pred int")
    rows = language.identify(docs, language.fit(docs)).collect()
    assert [(r.lang_pred, r.lang_score) for r in rows] == [("und", 0.0)] * 2
    none = docs.limit(0)
    assert language.identify(none, language.fit(none)).count() == 0 and repeats.periodic_runs(spark.createDataFrame([], "doc_id int, text string")).count() == 0
