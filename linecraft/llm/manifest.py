"""A Merkle manifest of a table of documents: proves what it held and finds rows that changed.

Each row is a leaf, the hash of its fields. The leaves of a language, in id order,
are hashed in pairs, level by level, up to one root; the roots of the languages are
hashed likewise to the root of the dataset. An odd last node is hashed alone.

The tree is cut into aligned subtrees of :data:`HEIGHT` levels. Tasks build them side
by side, and the roots of one tier of subtrees are the leaves of the next, so
nothing but bounded blocks is ever gathered. A subtree is stored in van Emde Boas
order: cut at half its height, the top part first and then the bottom parts, each
stored the same way. The path from a leaf to the root thus stays within few
neighbouring pieces, whatever the size of pages or caches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.operators.joins import broadcast_if_small, materialize

#: Levels of pairs in a stored subtree; one has up to 2 to this power leaves.
HEIGHT = 12
#: Fields of a leaf, in order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Rows that one task checks against one subtree at a time, at most about.
CHECKED_ROWS = 10_000

_SUBTREE = "tree string, block bigint, n_blocks bigint, n_leaves bigint, height int, nodes binary, root string"
_PATH = "tree string, place bigint, above array<string>"
_RESULT = "doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def _written(column: str) -> Column:
    """A field as ``length:value`` in bytes of UTF-8, or ``-`` if null."""
    value = F.col(column).cast("string")
    return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))


def document_leaves(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, leaf`` for each row of ``docs``; ``leaf`` is the hash of its :data:`FIELDS`."""
    return docs.select(
        F.col("doc_id").cast("bigint"), F.col("lang").cast("string"), F.sha2(F.concat(*map(_written, FIELDS)), 256).alias("leaf")
    )


def address(depth: int, index: np.ndarray, levels: int) -> np.ndarray:
    """Place of the nodes ``index`` at ``depth`` in a full tree of ``levels`` levels in van Emde Boas order."""
    if levels == 1:
        return np.zeros_like(index)
    top = levels // 2
    if depth < top:
        return address(depth, index, top)
    below = depth - top
    size = (1 << (levels - top)) - 1
    return (1 << top) - 1 + (index >> below) * size + address(below, index & ((1 << below) - 1), levels - top)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _count(n: int, levels: int) -> int:
    """Nodes that ``n`` leaves have after ``levels`` levels of pairs."""
    return -(-n >> levels)


def _builder(height: int):
    def build(table: pa.Table) -> pa.Table:
        level = table.sort_by("place")["digest"].to_pylist()
        tree, block, n = (table[c][0].as_py() for c in ("tree", "block", "n"))
        blocks, leaves = _count(n, height), len(level)
        own = height if blocks > 1 else (n - 1).bit_length()
        nodes = np.zeros(((2 << own) - 1, 32), np.uint8)
        for depth in range(own, -1, -1):
            if depth < own:
                level = [_hash("".join(level[i : i + 2])) for i in range(0, len(level), 2)]
            nodes[address(depth, np.arange(len(level)), own + 1)] = np.frombuffer(bytes.fromhex("".join(level)), np.uint8).reshape(-1, 32)
        row = {"tree": tree, "block": block, "n_blocks": blocks, "n_leaves": leaves, "height": own, "nodes": nodes.tobytes(), "root": level[0]}
        types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.string()]
        return pa.table({k: pa.array([v], t) for (k, v), t in zip(row.items(), types)})

    return build


def _siblings(subtree: dict, places: np.ndarray) -> list[list[str]]:
    """For each leaf of a subtree, by level: ``L`` or ``R`` and the sibling on that side, or nothing if it has none."""
    nodes, n, height = subtree["nodes"].hex(), subtree["n_leaves"], subtree["height"]
    steps: list[list[str]] = [[] for _ in places]
    for up in range(height):
        other = (places >> up) ^ 1
        at = (64 * address(height - up, other, height + 1)).tolist()
        for own, a, left, there in zip(steps, at, (other & 1 == 0).tolist(), (other < _count(n, up)).tolist()):
            own.append(("L" if left else "R") + nodes[a : a + 64] if there else "")
    return steps


def fold(leaf: str, steps: Sequence[str]) -> str:
    """The root that a leaf and the siblings on its way up give."""
    for step in steps:
        leaf = _hash(leaf if not step else step[1:] + leaf if step[0] == "L" else leaf + step[1:])
    return leaf


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``place`` in their ``tree``, from 0 by ``order``, and the number ``n`` of the tree's rows.

    Rows are numbered within sorted ranges; a small table of ranges says where each begins.
    """
    keys = ["tree", *order]
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranged = materialize(ranged.withColumn("_range", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id()), "ranges")
    tree = Window.partitionBy("tree")
    sizes = ranged.groupBy("tree", "_range").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    before = F.sum("_n").over(tree.orderBy("_range")) - F.col("_n") - F.col("_first")
    sizes = sizes.select("tree", "_range", before.alias("_before"), F.sum("_n").over(tree).alias("n"))
    return ranged.join(broadcast_if_small(materialize(sizes, "range-sizes")), ["tree", "_range"]).select(
        *rows.columns, (F.col("_before") + F.col("_at")).alias("place"), "n"
    )


def _tiers(leaves: DataFrame, path: str, height: int) -> list[DataFrame]:
    """Build subtrees over ``leaves`` (``tree, place, n, digest``), then over their roots, until each tree has one root."""
    tiers: list[DataFrame] = []
    while True:
        blocks = leaves.withColumn("block", F.shiftright("place", height)).groupBy("tree", "block")
        blocks.applyInArrow(_builder(height), _SUBTREE).write.parquet(f"{path}/tier={len(tiers)}")
        tiers.append(leaves.sparkSession.read.schema(_SUBTREE).parquet(f"{path}/tier={len(tiers)}"))
        more = tiers[-1].where("n_blocks > 1")
        if more.isEmpty():
            return tiers
        leaves = more.select("tree", F.col("block").alias("place"), F.col("n_blocks").alias("n"), F.col("root").alias("digest"))


def _leaf_paths(subtrees: DataFrame) -> DataFrame:
    """``tree, place, above`` for each leaf of subtrees that have a path ``above``: the steps up to the root."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                places = np.arange(row["n_leaves"])
                paths = [steps + row["above"] for steps in _siblings(row, places)]
                columns = [pa.array([row["tree"]] * len(places), pa.string()), pa.array(places + row["first"]), pa.array(paths, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays(columns, ["tree", "place", "above"])

    return subtrees.mapInArrow(run, _PATH)


def _root_paths(tiers: list[DataFrame], trees: DataFrame, height: int) -> DataFrame:
    """``tree, place, above`` for the root of each subtree of the lowest tier, given those of whole trees (``tree, above``)."""
    lower = None
    for tier in reversed(tiers):
        paths = tier.where("n_blocks = 1").join(trees, "tree").select("tree", F.col("block").alias("place"), "above")
        lower = paths if lower is None else paths.unionByName(lower)
        if tier is not tiers[0]:
            held = tier.withColumn("place", F.col("block")).join(lower, ["tree", "place"])
            lower = _leaf_paths(held.withColumn("first", F.shiftleft("block", height)))
    return lower


def write_manifest(docs: DataFrame, path: str, height: int = HEIGHT) -> None:
    """Write the manifest of ``docs`` (``doc_id, source, lang, n_chars, text``) into the new folder ``path``.

    It holds ``leaves`` (each row's hash and place), ``subtrees`` and ``tops`` (the
    hashes above them, by tier) and ``paths`` (the way from each lowest subtree to
    the root). Nulls are values of their own. Languages are ordered by their
    bytes, null first, and rows by ``doc_id``, null first; rows of equal ids follow
    in the order of their hashes. An empty table has an empty manifest. Other columns are
    not read. ``height`` bounds what one task holds and doesn't change any hash.
    """
    spark = docs.sparkSession
    rows = materialize(document_leaves(docs).withColumn("tree", _written("lang")), "leaves")
    _placed(rows, "doc_id", "leaf").write.parquet(f"{path}/leaves")
    leaves = spark.read.parquet(f"{path}/leaves")
    tiers = _tiers(leaves.select("tree", "place", "n", F.col("leaf").alias("digest")), f"{path}/subtrees", height)
    names = rows.select("tree", "lang").distinct()
    roots = [tier.where("n_blocks = 1").select(F.col("tree").alias("_tree"), F.col("root").alias("digest")) for tier in tiers]
    found = roots[0]
    for more in roots[1:]:
        found = found.unionByName(more)
    found = found.join(names.withColumnRenamed("tree", "_tree"), "_tree").withColumn("tree", F.lit(""))
    subroots = materialize(_placed(found, "lang"), "language-roots")
    tops = _tiers(subroots.select("tree", "place", "n", "digest"), f"{path}/tops", height)
    root = tops[-1].where("n_blocks = 1").select("root")
    none = F.array().cast("array<string>")
    whole = _root_paths(tops, subroots.select("tree").distinct().withColumn("above", none), height)
    held = tops[0].withColumn("place", F.col("block")).join(whole, ["tree", "place"]).withColumn("first", F.shiftleft("block", height))
    above = _leaf_paths(held).join(subroots, ["tree", "place"]).select(F.col("_tree").alias("tree"), "above", F.col("digest").alias("subroot"))
    above = materialize(above, "language-paths")
    paths = _root_paths(tiers, above.select("tree", "above"), height)
    # One row for the dataset's root, and one per language.
    paths.join(above.select("tree", "subroot"), "tree").join(F.broadcast(root.withColumnRenamed("root", "dataset_root"))).write.parquet(f"{path}/paths")


def _checker(rows: pa.Table, subtrees: pa.Table) -> pa.Table:
    places = rows["place"].to_numpy() if rows.num_rows else np.zeros(0, np.int64)
    out: list[tuple] = []
    for subtree in subtrees.to_pylist()[: bool(rows.num_rows)]:
        root, subroot = subtree["dataset_root"], subtree["subroot"]
        paths = _siblings(subtree, places - subtree["first"])
        for doc_id, claimed, leaf, steps in zip(*(rows[c].to_pylist() for c in ("doc_id", "claimed", "leaf")), paths):
            steps += subtree["above"]
            folded = fold(claimed, steps)
            out.append((doc_id, leaf, subroot, root, _hash("".join([s[1:] for s in steps])), folded, folded == root))
    names = [c.split()[0] for c in _RESULT.split(", ")]
    types = [pa.int64(), *[pa.string()] * 5, pa.bool_()]
    return pa.table({name: pa.array([r[i] for r in out], kind) for i, (name, kind) in enumerate(zip(names, types))})


def verify(docs: DataFrame, path: str, height: int = HEIGHT) -> DataFrame:
    """Check each row of ``docs`` against the manifest in ``path``, written with the same ``height``.

    Returns ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``:
    the stored hashes of the row, its language and the dataset, a hash of the
    siblings that prove it, and the root that the row as it is now gives with
    them. A row is verified if that is the dataset's root. A changed row is found by its
    ``doc_id``; one that the manifest doesn't hold, or holds several times with
    other contents, has nulls and isn't verified.
    """
    spark = docs.sparkSession
    leaves = spark.read.parquet(f"{path}/leaves").select("tree", "place", "doc_id", "leaf")
    known = leaves.groupBy(F.col("leaf").alias("claimed")).agg(F.min(F.struct("tree", "place")).alias("same"))
    by_id = leaves.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min(F.struct("tree", "place", "leaf")).alias("other"), F.count("*").alias("_n"))
    now = document_leaves(docs).select("doc_id", F.col("leaf").alias("claimed"))
    found = now.join(known, "claimed", "left").join(by_id.where("_n = 1").drop("_n"), "doc_id", "left")
    same = F.col("same").isNotNull()
    found = materialize(
        found.select(
            "doc_id",
            "claimed",
            F.when(same, F.col("claimed")).otherwise(F.col("other.leaf")).alias("leaf"),
            F.coalesce("same.tree", "other.tree").alias("tree"),
            F.coalesce("same.place", "other.place").alias("place"),
            F.monotonically_increasing_id().alias("_at"),
        ).withColumn("block", F.shiftright("place", height)),
        "located",
    )
    # Many rows can be copies of one leaf; their subtree then goes to several tasks.
    shares = found.where("tree IS NOT NULL").groupBy("tree", "block").agg(F.ceil(F.count("*") / CHECKED_ROWS).alias("shares"))
    shares = materialize(shares, "shares")
    dealt = found.join(broadcast_if_small(shares), ["tree", "block"]).withColumn("share", F.pmod("_at", "shares")).drop("shares", "_at")
    ways = spark.read.parquet(f"{path}/paths").withColumnRenamed("place", "block")
    subtrees = spark.read.schema(_SUBTREE).parquet(f"{path}/subtrees/tier=0").join(ways, ["tree", "block"]).join(shares, ["tree", "block"])
    subtrees = subtrees.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("shares") - 1)).alias("share"), F.shiftleft("block", height).alias("first"))
    keys = ["tree", "block", "share"]
    checked = dealt.groupBy(*keys).cogroup(subtrees.groupBy(*keys)).applyInArrow(_checker, _RESULT)
    nulls = [F.lit(None).cast("string").alias(c) for c in ("leaf", "subroot", "root", "proof_sha256", "folded_root")]
    return checked.unionByName(found.where("tree IS NULL").select("doc_id", *nulls, F.lit(False).alias("verified")))
