"""The Merkle manifest against a plain tree, on small made-up documents."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from linecraft.llm import manifest
from linecraft.session import fresh_folder

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, tree string"


def rows():
    out = [(i * 3 % 101, f"text é {i}", ("en", "de", None, "日")[i % 7 % 4], "s" if i % 5 else None, i, "own") for i in range(95)]
    return out + [(500, None, "single", None, None, None), (501, "", "", "", 0, ""), (None, "a", "en", "s", 1, None), out[3], out[3], (6, "another text", "de", "s", 2, None)]


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    doc_id, text, lang, source, n_chars, _ = row
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def climb(level):
    """All levels above ``level`` in a plain tree, itself included."""
    levels = [level]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i : i + 2])) for i in range(0, len(levels[-1]), 2)])
    return levels


def proof(levels, at):
    return "".join("".join(level[at >> up ^ 1 : (at >> up ^ 1) + 1]) for up, level in enumerate(levels[:-1]))


@pytest.fixture(scope="module")
def expected():
    trees = {}
    for row in rows():
        trees.setdefault(row[2], []).append(row)
    names = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    own = {t: sorted(trees[t], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for t in names}
    levels = {t: climb([leaf(r) for r in own[t]]) for t in names}
    top = climb([levels[t][-1][0] for t in names])
    found = {}
    for i, t in enumerate(names):
        for k, row in enumerate(own[t]):
            found.setdefault(leaf(row), (row[0], leaf(row), levels[t][-1][0], top[-1][0], digest(proof(levels[t], k) + proof(top, i))))
    return found


@pytest.mark.parametrize("height", [2, manifest.HEIGHT])
def test_proofs_equal_those_of_a_plain_tree(spark, expected, height):
    docs = spark.createDataFrame(rows(), COLUMNS).repartition(5)
    path = fresh_folder(spark, "manifest")
    manifest.write_manifest(docs, path, height)
    checked = manifest.verify(docs, path, height).collect()
    assert sorted(tuple(r)[:5] for r in checked if r.doc_id is not None) == sorted(expected[leaf(r)] for r in rows() if r[0] is not None)
    assert all(r.verified and r.folded_root == r.root for r in checked) and len(checked) == len(rows())


def test_changed_and_unknown_rows_are_found(spark, expected):
    docs = spark.createDataFrame(rows(), COLUMNS)
    path = fresh_folder(spark, "manifest")
    manifest.write_manifest(docs, path, 3)
    new = spark.createDataFrame([(900, "new", "en", "s", 3, None), (None, "new", "en", "s", 3, None)], COLUMNS)
    changed = docs.withColumn("text", F.when(F.col("doc_id").isin(4, 500, 6), F.lit("edited")).otherwise(F.col("text")))
    changed = changed.withColumn("lang", F.when(F.col("doc_id") == 7, "fr").otherwise(F.col("lang")))
    got = manifest.verify(changed.unionByName(new), path, 3).collect()
    bad = [r for r in got if not r.verified]
    # The manifest holds two documents 6, so which of them a changed row was isn't known.
    assert sorted(((r.doc_id or 0), r.leaf in expected) for r in bad) == [(0, False), (4, True), (6, False), (6, False), (7, True), (500, True), (900, False)]
    assert all(r.folded_root != r.root for r in bad if r.leaf) and len(got) == len(rows()) + 2


def test_addresses_fill_the_layout_and_keep_small_trees_together():
    for levels in range(1, 9):
        order = np.concatenate([manifest.address(d, np.arange(1 << d), levels) for d in range(levels)])
        assert sorted(order) == list(range((1 << levels) - 1))
    # In a tree of four levels, each node of the third level is stored next to its two children.
    parents = manifest.address(2, np.arange(4), 4)
    assert manifest.address(3, np.arange(8), 4).reshape(4, 2).tolist() == [[p + 1, p + 2] for p in parents]


def test_empty_table(spark):
    none = spark.createDataFrame([], COLUMNS)
    path = fresh_folder(spark, "manifest")
    manifest.write_manifest(none, path)
    assert manifest.verify(none, path).count() == 0
    assert [r.verified for r in manifest.verify(spark.createDataFrame(rows()[:2], COLUMNS), path).collect()] == [False, False]


def test_many_copies_of_a_row_are_dealt_to_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(manifest, "CHECKED_ROWS", 50)
    docs = spark.createDataFrame(rows() + [rows()[5]] * 400, COLUMNS)
    path = fresh_folder(spark, "manifest")
    manifest.write_manifest(docs, path)
    assert manifest.verify(docs, path).where("verified").count() == len(rows()) + 400
