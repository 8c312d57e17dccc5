"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecraft.operators.joins import broadcast_if_small, materialize


def fold(folds: int, column: str = "doc_id"):
    """Fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(column).cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """About ``rows`` labelled documents at most: ``doc_id, text, label`` (0 or 1).

    The sample is a share of the hash range of ``doc_id``, the same at each
    run. Null labels and ids are left out; of repeated labels the lower one is used,
    and of documents with equal texts the first by id.
    """
    known = labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(label).cast("int").alias("label")).where(
        "doc_id IS NOT NULL AND label IS NOT NULL"
    )
    known = known.groupBy("doc_id").agg(F.min("label").alias("label"))
    share = min(1.0, rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    sample = texts.join(broadcast_if_small(chosen), "doc_id")
    first = sample.groupBy("text").agg(F.min(F.struct("doc_id", "label")).alias("first"))
    return materialize(first.select("first.doc_id", "text", "first.label"), "labelled")
