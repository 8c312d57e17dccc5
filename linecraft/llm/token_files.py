"""Token-id files: fixed-size id blocks, transposed into byte planes and compressed.

A token file is a folder with two Parquet tables, so any store that Spark
reaches can hold it and Spark's commit protocol makes a lost task harmless.

``chunks`` holds runs of whole documents in ascending ``doc_id`` order: their
ids and lengths, and the token ids as blocks of :data:`BLOCK_IDS`. Each block is
transposed into four byte planes (all lowest bytes first, then the next ones)
and each plane is a zstandard frame: the high planes of small ids are almost
constant and vanish. ``index`` locates each chunk: its first and last document
and the number of ids before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.llm.hashing import slices
from linecraft.llm.tokens import encoder

BLOCK_IDS = 1 << 15
#: A chunk ends with the document that brings it to this many ids.
CHUNK_IDS = 1 << 18

_CHUNK = (
    "shard int, chunk int, shard_start bigint, n_ids bigint, doc_ids array<bigint>, "
    "lengths array<bigint>, planes array<binary>"
)


def to_planes(ids: np.ndarray) -> list[bytes]:
    """Compressed byte planes of ``ids``, four for each block."""
    press = zstandard.ZstdCompressor(level=3)
    return [
        press.compress(plane.tobytes())
        for at in range(0, len(ids), BLOCK_IDS)
        for plane in np.ascontiguousarray(ids[at : at + BLOCK_IDS], "<u4").view(np.uint8).reshape(-1, 4).T
    ]


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids that :func:`to_planes` was given."""
    expand = zstandard.ZstdDecompressor()
    raw = [np.frombuffer(expand.decompress(p), np.uint8) for p in planes]
    blocks = [np.stack(raw[i : i + 4], axis=1).reshape(-1).view("<u4") for i in range(0, len(raw), 4)]
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


def _chunks(tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, chunk, before, held = TaskContext.get().partitionId(), 0, 0, 0
        doc_ids, lengths, ids = [], [], []

        def row() -> pa.RecordBatch:
            joined = np.concatenate(ids)
            values = [shard, chunk, before, len(joined), doc_ids, lengths, to_planes(joined)]
            names = ["shard", "chunk", "shard_start", "n_ids", "doc_ids", "lengths", "planes"]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary())]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)

        for batch in slices(batches):
            found, n = encoder(tokenizer).encode(batch.column("text"))
            ends = np.cumsum(n)
            for doc_id, first, end in zip(batch.column("doc_id").to_pylist(), ends - n, ends):
                ids.append(np.append(found[first:end], np.uint32(end_id)))
                doc_ids.append(doc_id)
                lengths.append(int(end - first) + 1)
                held += lengths[-1]
                if held >= CHUNK_IDS:
                    yield row()
                    chunk, before, held = chunk + 1, before + held, 0
                    doc_ids, lengths, ids = [], [], []
        if ids:
            yield row()

    return run


def write_token_file(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Tokenise ``docs`` (``doc_id``, ``text``) and write them as a token file.

    ``tokenizer`` is the path of a tokenizers-library JSON file that the
    executors can read; ``end_id`` closes each document. A null text is empty.
    Rows with equal or null ids all stay: nulls come first, equal ids in text
    order. An empty table gives an empty file. Other columns are not read.
    """
    ordered = (
        docs.select(F.col("doc_id").cast("bigint"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInArrow(_chunks(tokenizer, end_id), _CHUNK).write.option("compression", "none").parquet(f"{path}/chunks")
    chunks = docs.sparkSession.read.parquet(f"{path}/chunks").drop("planes")
    # One row per writing task, so a single ordered window over them stays small.
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("shard")) - F.col("_n")
    index = chunks.join(F.broadcast(shards.select("shard", before.alias("_before"))), "shard").select(
        "shard",
        "chunk",
        (F.col("_before") + F.col("shard_start")).alias("start"),
        "n_ids",
        F.size("doc_ids").alias("n_docs"),
        F.array_min("doc_ids").alias("first_doc_id"),
        F.array_max("doc_ids").alias("last_doc_id"),
    )
    index.write.parquet(f"{path}/index")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "start", "ids"]
    for batch in batches:
        for row in batch.to_pylist():
            ends = np.cumsum(row["lengths"])
            raw = from_planes(row["planes"]).tobytes()
            bounds = np.append(0, ends * 4)
            parts = [raw[a:b] for a, b in zip(bounds, bounds[1:])]
            start = row["start"] + ends - row["lengths"]
            yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(start), pa.array(parts, pa.binary())], names)


def read_token_file(spark: SparkSession, path: str, first_doc: int | None = None, last_doc: int | None = None) -> DataFrame:
    """Documents of a token file: ``(doc_id, start, ids)``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian
    unsigned 32-bit integers. With ``first_doc`` or ``last_doc`` only chunks
    that meet that range are decompressed.
    """
    index = spark.read.parquet(f"{path}/index")
    chunks = spark.read.parquet(f"{path}/chunks")
    # One row per writing task.
    starts = index.groupBy("shard").agg(F.min("start").alias("_before"))
    ids = F.col("doc_ids")
    if first_doc is not None:
        chunks = chunks.where(F.array_max(ids) >= first_doc)
    if last_doc is not None:
        chunks = chunks.where(F.array_min(ids) <= last_doc)
    found = chunks.join(F.broadcast(starts), "shard").select(
        (F.col("_before") + F.col("shard_start")).alias("start"), "doc_ids", "lengths", "planes"
    )
    docs = found.mapInArrow(_documents, "doc_id bigint, start bigint, ids binary")
    if first_doc is not None:
        docs = docs.where(F.col("doc_id") >= first_doc)
    if last_doc is not None:
        docs = docs.where(F.col("doc_id") <= last_doc)
    return docs
