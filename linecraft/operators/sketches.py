"""One-pass estimates with stated error bounds: frequent tokens, distinct tokens.

Frequent tokens use a mergeable per-task summary: each task counts its own
tokens exactly, keeps its ``capacity`` most frequent ones and remembers the
largest count it discarded (its floor). A token's estimate is the sum, over
all tasks, of its kept count or that task's floor. Estimates never fall below
the true count and exceed it by at most ``N / (capacity + 1)`` for ``N``
tokens, and only the kept tokens (at most ``capacity`` per task) are shuffled,
not the whole vocabulary.

Distinct counts use HyperLogLog sketches, which merge across tasks and groups.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecraft.operators.joins import materialize

SUMMARY_SCHEMA = "word string, excess bigint, floor bigint"


def _summarize(capacity: int, sep: str):
    # Everything the task runs is defined here, so it ships with the closure.
    def line_tokens(lines: pd.Series) -> pd.Series:
        """Tokens of the lines with the positional rule (trailing empties dropped)."""
        lines = lines.dropna()
        stripped = lines.str.rstrip(sep)
        keep = (stripped != "") | (lines == "")
        return stripped[keep].str.split(sep, regex=False).explode()

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: pd.Series | None = None
        for batch in batches:
            local = line_tokens(batch["line"]).value_counts(sort=False)
            counts = local if counts is None else counts.add(local, fill_value=0)
        if counts is None or counts.empty:
            return
        counts = counts.astype("int64").sort_values(ascending=False, kind="stable")
        floor = int(counts.iloc[capacity]) if len(counts) > capacity else 0
        kept = counts.iloc[:capacity]
        yield pd.DataFrame(
            {"word": kept.index.astype(object), "excess": (kept.values - floor).astype("int64"), "floor": 0}
        )
        yield pd.DataFrame({"word": [None], "excess": [0], "floor": [floor]})

    return summarize


def frequent_tokens(lines: DataFrame, k: int = 100, capacity: int = 2000, sep: str = " ") -> DataFrame:
    """Estimated ``k`` most frequent tokens of column ``line``: ``(word, est_cnt)``.

    ``c(w) <= est_cnt <= c(w) + N / (capacity + 1)``; every token whose true
    count exceeds the k-th largest true count by more than twice that error
    is among the results.
    """
    summaries = lines.select("line").mapInPandas(_summarize(capacity, sep), SUMMARY_SCHEMA)
    merged = materialize(
        summaries.groupBy("word").agg(F.sum("excess").alias("excess"), F.sum("floor").alias("floor")), "token-summary"
    )
    total_floor = merged.where(F.col("word").isNull()).agg(F.sum("floor")).first()[0] or 0
    est = (F.col("excess") + F.lit(total_floor)).cast("bigint")
    candidates = merged.where(F.col("word").isNotNull())
    return candidates.select("word", est.alias("est_cnt")).orderBy(F.col("est_cnt").desc(), "word").limit(k)


def distinct_tokens(tokens: DataFrame, by: Sequence[str], lg_k: int = 16, total_label: str = "all") -> DataFrame:
    """Estimated distinct ``word`` values per ``by`` group plus one overall row.

    Each group builds one HyperLogLog sketch (2^lg_k buckets, relative error
    about 1.04 / 2^(lg_k/2), 0.4% for 16); the overall row is the union of the
    group sketches, so the tokens are scanned and shuffled once (the second
    branch reuses the first branch's exchange). Sketches skip empty strings, so
    every token is counted with a character before it.
    """
    if len(by) != 1:
        raise ValueError("distinct_tokens groups by exactly one column")
    group = by[0]
    sketches = tokens.groupBy(group).agg(F.hll_sketch_agg(F.concat(F.lit("="), "word"), lg_k).alias("_s"))
    per_group = sketches.select(F.col(group), F.hll_sketch_estimate("_s").cast("double").alias("est_distinct"))
    overall = sketches.agg(F.hll_union_agg("_s").alias("_s")).select(
        F.lit(total_label).alias(group), F.hll_sketch_estimate("_s").cast("double").alias("est_distinct")
    )
    return per_group.unionByName(overall)
