"""Estimates over the essays: frequent tokens and distinct tokens per folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linecraft.operators import tokenize
from linecraft.operators.sketches import distinct_tokens, frequent_tokens
from linecraft.plans.words import ESSAY_ROOT, essay_lines
from linecraft.sources import folder_after


def approx_top_words(spark: SparkSession, tables_dir: str, k: int = 100, capacity: int = 2000) -> DataFrame:
    """The ``k`` most frequent essay tokens with over-estimates within ``N / (capacity + 1)``."""
    return frequent_tokens(essay_lines(spark, tables_dir), k, capacity)


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct essay tokens per essay folder and overall (``'all'``)."""
    lines = essay_lines(spark, tables_dir, "file_path").withColumn("folder", folder_after("file_path", ESSAY_ROOT))
    return distinct_tokens(tokenize(lines, "line", " ", keep=["folder"]), ["folder"])
