"""Near-duplicate documents by min-max hashing, confirmed on full shingle sets.

A document is the set of its word shingles. Each hash function gives two
signature values, the smallest and the largest hash in the set; both agree
between two sets with the probability of their Jaccard similarity, so half the
hash functions give a signature of a given length. Bands of :data:`ROWS` values
are compared: documents that share a band are candidates.

Links decide components, so a group of similar documents needs no comparison of
all its pairs. Every document of a band is first compared with the band's
smallest member. Only documents of a band that are then still in different
components can add links: those outside the band's largest component are tried on
all its documents, and pairs are compared whose parity sketches leave it possible.
Documents with equal sets are one class with one signature. The rows of a band or
a smallest member that very many documents share are split over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecraft.llm.components import connected_components
from linecraft.llm.hashing import blocks, mix, slices, windows, words
from linecraft.operators.joins import broadcast_if_small, hot_keys, materialize, split_hot_rows

#: Values in a band, and bands. A pair of similarity 0.8 is missed with a chance of 5e-4, one of 0.85 with 2e-6.
ROWS, BANDS = 8, 42
#: 64-bit words of the parity sketch that bounds how many shingles two sets don't share.
PARITY_WORDS = 8
#: A band is split over tasks from this share of all rows on; a document has a row in each of its bands.
HOT_SHARE = 0.1 / BANDS


@cache
def _functions(rows: int, bands: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash functions for a signature of ``bands`` times ``rows`` values, and the factors that join a band."""
    n, random = rows * bands // 2, np.random.default_rng([rows, bands])
    factors = random.integers(0, 1 << 31, (n, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    joins = random.integers(0, 1 << 63, (bands, rows), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return random.integers(0, 1 << 32, (n, 1), dtype=np.uint32), factors, joins


_IS_WORD = np.ones(256, bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's word shingles; a shorter text is one shingle."""
    for first, last in blocks(texts):
        found = words(texts[first:last], _IS_WORD)
        shingles = windows(found.codes, size)
        for a, b in zip(found.bounds[:-1], found.bounds[1:]):
            if b - a >= size:
                yield np.unique(shingles[a : b - size + 1])
            else:
                yield windows(found.codes[a:b], b - a) if b > a else shingles[:0]


def signature(shingles: np.ndarray, rows: int = ROWS, bands: int = BANDS) -> np.ndarray:
    """Band keys of a shingle set that isn't empty."""
    flips, factors, joins = _functions(rows, bands)
    low, high = np.full(len(flips), 0xFFFFFFFF, np.uint32), np.zeros(len(flips), np.uint32)
    for at in range(0, len(shingles), 1024):
        hashes = (shingles[None, at : at + 1024].astype(np.uint32) ^ flips) * factors
        np.minimum(low, hashes.min(axis=1), out=low)
        np.maximum(high, hashes.max(axis=1), out=high)
    return mix((np.concatenate([low, high]).reshape(bands, rows).astype(np.uint64) * joins).sum(axis=1)).view(np.int64)


def smallest_hashes(shingles: np.ndarray, n: int) -> np.ndarray:
    """The least hash of a set that isn't empty, under each of ``n`` hash functions."""
    flips, factors, _ = _functions(ROWS, BANDS)
    least = ((shingles[None].astype(np.uint32) ^ flips[:n]) * factors[:n]).min(axis=1)
    return least.astype(np.int64) + (np.arange(n) << 32)


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts, classes, bands, known = [], [], [], {}
            for shingles in shingle_sets(batch.column("text"), size):
                name = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                if len(shingles) and name not in known:
                    known[name] = signature(shingles)
                counts.append(len(shingles))
                classes.append(name if len(shingles) else None)
                bands.append(known.get(name))
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(classes, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "class", "bands"])

    return run


def _parity(shingles: np.ndarray) -> np.ndarray:
    """For each of the sketch's bits, whether an odd number of shingles falls on it."""
    odd = np.bincount((shingles % np.uint64(64 * PARITY_WORDS)).astype(np.int64), minlength=64 * PARITY_WORDS) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = list(shingle_sets(batch.column("text"), size))
            columns = [[s.view(np.int64) for s in sets], [_parity(s) for s in sets]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.list_(pa.int64())) for c in columns)], ["doc_id", "shingles", "parity"]
            )

    return run


def _split(small: DataFrame, large: DataFrame, key: str, hot: dict, copy_large: bool = True) -> tuple[DataFrame, DataFrame]:
    """Both sides with a ``_cell`` to join on besides ``key``, so that each ``hot`` key is spread over tasks."""
    if not hot:
        return small.withColumn("_cell", F.lit(0)), large.withColumn("_cell", F.lit(0))
    cells = int(large.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return split_hot_rows(small, large, key, hot, cells, copy_large)


def _with_band(bands: DataFrame, rows: DataFrame, hot: dict) -> DataFrame:
    """``rows`` of the bands in ``bands``, which has one row a band, with its columns."""
    bands, rows = _split(bands, rows, "band", hot, copy_large=False)
    return rows.join(bands, ["band", "_cell"]).drop("_cell")


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (``a``, ``b``) with the sizes of their sets' intersection and union; very many can share a ``b``."""
    pairs = materialize(pairs, "pairs")
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("_b"))
    right, pairs = _split(right, pairs, "b", hot_keys(pairs, "b", HOT_SHARE), copy_large=False)
    shared = F.size(F.array_intersect("_a", "_b"))
    return (
        pairs.join(left, "a")
        .join(right, ["b", "_cell"])
        .select("a", "b", shared.alias("shared"), (F.size("_a") + F.size("_b") - shared).alias("total"))
    )


def _not_linked_yet(placed: DataFrame, percent: int, hot: dict) -> DataFrame:
    """Pairs (``a``, ``b``) that share a band, lie in different groups and can be alike enough.

    One document of such a pair lies outside the band's largest group (``main``),
    so the members of that group aren't tried on each other. Each bit of the parity
    sketches that differs needs a shingle of its own that only one of the sets has.
    Pairs with more such bits than the wanted similarity allows are left out inside
    the join, and no pair that is alike is lost.
    """
    both = F.col("x.n") + F.col("y.n")
    apart = sum(F.bit_count(F.col(f"x.p{i}").bitwiseXOR(F.col(f"y.p{i}"))) for i in range(PARITY_WORDS))
    alike = F.greatest(apart, F.abs(F.col("x.n") - F.col("y.n"))) * (100 + percent) <= both * (100 - percent)
    once = (F.col("y.group") == F.col("y.main")) | (F.col("x.group") < F.col("y.group"))
    x, y = _split(placed.where("group != main"), placed, "band", hot)
    same = (F.col("x.band") == F.col("y.band")) & (F.col("x._cell") == F.col("y._cell")) & (F.col("x.group") != F.col("y.group"))
    pairs = x.alias("x").join(y.alias("y"), same & once & alike)
    return pairs.select(F.greatest("x.first_id", "y.first_id").alias("a"), F.least("x.first_id", "y.first_id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, percent: int = 80, shingle: int = 5) -> DataFrame:
    """Component of each document: ``doc_id, n_shingles, component_id, kept``.

    Documents of ``docs`` (``doc_id``, ``text``) whose shingle sets have a
    Jaccard similarity of at least ``percent`` / 100 are linked;
    ``component_id`` is the smallest ``doc_id`` that links reach, and ``kept``
    marks the document that has it. Words are runs without ASCII white space,
    A-Z taken as a-z. A text of fewer than ``shingle`` words is one shingle.
    A text without words, a null text and a row without ``doc_id`` are linked
    with nothing and kept. Rows that share a ``doc_id`` are each judged by
    their own text. An empty table gives an empty one. Other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    signed = materialize(
        docs.mapInArrow(_signatures(shingle), "doc_id bigint, n_shingles bigint, class binary, bands array<bigint>"), "signatures"
    )
    classes = materialize(
        signed.where("class IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("class")
        .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")),
        "classes",
    )
    banded = classes.select("first_id", "n", F.explode("bands").alias("band"))
    centres = banded.groupBy("band").agg(F.min("first_id").alias("centre"), F.count("*").alias("_n")).where("_n > 1")
    hot = hot_keys(banded, "band", HOT_SHARE)
    members = materialize(_with_band(centres.drop("_n"), banded, hot), "band-members")
    needed = members.select(F.col("first_id").alias("doc_id")).distinct()
    sets = materialize(
        docs.join(broadcast_if_small(needed), "doc_id", "left_semi").mapInArrow(_sets(shingle), "doc_id bigint, shingles array<bigint>, parity array<bigint>"),
        "shingle-sets",
    )

    def linked(compared: DataFrame) -> DataFrame:
        return compared.where(F.lit(100) * F.col("shared") >= F.lit(percent) * F.col("total"))

    to_centre = materialize(
        _compared(members.where("first_id != centre").select(F.col("first_id").alias("a"), F.col("centre").alias("b")).distinct(), sets),
        "compared",
    )
    groups = connected_components(linked(to_centre).select("a", "b"))
    placed = members.select("band", "first_id").join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
    placed = placed.select("band", "first_id", F.coalesce("component", "first_id").alias("group"))
    sizes = placed.groupBy("band", "group").agg(F.struct(F.count("*").alias("n"), "group").alias("size"))
    apart = sizes.groupBy("band").agg(F.max("size").alias("most"), F.count("*").alias("groups")).where("groups > 1")
    parities = sets.select(F.col("doc_id").alias("first_id"), F.size("shingles").alias("n"), *[F.get("parity", F.lit(i)).alias(f"p{i}") for i in range(PARITY_WORDS)])
    placed = materialize(_with_band(apart.select("band", F.col("most.group").alias("main")), placed, hot).join(parities, "first_id"), "crowded-bands")
    rest = _not_linked_yet(placed, percent, hot)
    more = linked(_compared(rest, sets)).select("a", "b")
    groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))
    named = classes.select("class", "first_id").join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
    component = F.coalesce("component", "first_id", "doc_id")
    return signed.drop("bands").join(
        named.select("class", "first_id", "component"), "class", "left"
    ).select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 80, shingle: int = 5) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, the one with the smallest ``doc_id``.

    All columns stay. Of repeated rows (equal ``doc_id`` and ``text``) one is
    kept; rows without an id all stay.
    """
    found = near_duplicates(docs, percent, shingle).select("doc_id", "kept").where("doc_id IS NOT NULL")
    # A repeated id can have a text that is kept and one that isn't.
    found = materialize(found.groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count("*").alias("n")), "kept")
    left = docs.join(broadcast_if_small(found.where("NOT kept").select("doc_id")), "doc_id", "left_anti")
    repeated = broadcast_if_small(found.where("kept AND n > 1").select("doc_id"))
    once = left.join(repeated, "doc_id", "left_anti")
    again = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return once.unionByName(again).select(*docs.columns)
