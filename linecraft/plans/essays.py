"""Essays as texts: keywords of each file, a search index and likely spelling mistakes.

Here a word is a longest run of letters and combining marks, in lower case, so
case and punctuation don't matter. The token jobs in
:mod:`linecraft.plans.words` keep both instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.operators import join_names, materialize
from linecraft.session import fresh_folder
from linecraft.sinks import write_table
from linecraft.sources import ESSAYS, read_table, table_path

WORD = r"[\p{L}\p{M}]+"


def word_counts(lines: DataFrame, *by: str) -> DataFrame:
    """``(*by, word, cnt)``: occurrences of each word, overall or per group; NULL lines have none."""
    words = F.explode(F.regexp_extract_all("line", F.lit(WORD), F.lit(0)))
    return lines.select(*by, words.alias("word")).groupBy(*by, F.lower("word").alias("word")).agg(F.count(F.lit(1)).alias("cnt"))


def keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most characteristic words of each file: ``(file_path, pos, word, cnt, weight)``.

    A word's weight is its count times ln(files / files that hold it), rounded to
    six decimals; ties are listed by word. Words that all files hold are left
    out. Every task keeps the best ``k`` words of each file it sees before they
    meet, so no task sorts all words of a large file.
    """
    counts = materialize(word_counts(lines, "file_path"), "file-words")
    n_files = lines.select(F.count_distinct("file_path")).first()[0]
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") < n_files)
    weight = F.round(F.col("cnt") * F.log(F.lit(float(n_files)) / F.col("n")), 6)
    weighed = join_names(counts, materialize(spread, "word-files"), "word").withColumn("weight", weight)
    best = Window.partitionBy("file_path").orderBy(F.col("weight").desc(), F.col("word").asc())
    return weighed.withColumn("pos", F.row_number().over(best)).where(F.col("pos") <= k).select(
        "file_path", "pos", "word", "cnt", "weight"
    )


def essay_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Describe each essay file by the ten words most characteristic of it."""
    return keywords(read_table(spark, tables_dir, ESSAYS, ["file_path", "line"]))


def line_words(lines: DataFrame) -> DataFrame:
    """``(file_path, line_no, word, cnt)``: occurrences of each word in each row, counted within the row."""
    found = F.array_sort(F.transform(F.regexp_extract_all("line", F.lit(WORD), F.lit(0)), F.lower))
    words = lines.select("file_path", "line_no", found.alias("words"), F.size(found).alias("n"))
    places = F.when(F.col("n") > 0, F.sequence(F.lit(0), F.col("n") - 1))
    first = F.filter(places, lambda i: (i == 0) | (F.get("words", i) != F.get("words", i - 1)))
    counted = F.transform("first", lambda at, k: F.struct(
        F.get("words", at).alias("word"), (F.coalesce(F.get("first", k + 1), F.col("n")) - at).cast("bigint").alias("cnt")))
    return words.withColumn("first", first).select("file_path", "line_no", F.inline(counted))


def write_search_index(lines: DataFrame, output: str, inputs: tuple[str, ...] = ()) -> None:
    """Write ``(word, file_path, cnt, line_nos)`` for each word and file that holds it.

    The rows are written in ranges of words, each file sorted, so a reader that
    filters on ``word`` skips all files, and all parts of files, whose range
    doesn't hold it. Words are counted within their line, so a task that reads
    lines holds no table of their words; each word of a file is then gathered by one task.
    """
    hits = line_words(lines).repartition("word", "file_path").groupBy("word", "file_path").agg(
        F.sum("cnt").alias("cnt"), F.sort_array(F.collect_set("line_no")).alias("line_nos")
    )
    hits = materialize(hits, "index-rows")
    write_table(hits.repartitionByRange("word", "file_path").sortWithinPartitions("word", "file_path"), output, inputs)


def find_word(spark: SparkSession, index: str, word: str) -> DataFrame:
    """Files and lines that hold ``word``, in any case, from a written index."""
    return spark.read.parquet(index).where(F.col("word") == F.lower(F.lit(word)))


def essay_search_index(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Index all essays by word; returns the index as written."""
    output = output or fresh_folder(spark, "search-index")
    write_search_index(read_table(spark, tables_dir, ESSAYS, ["file_path", "line_no", "line"]), output, (table_path(tables_dir, ESSAYS),))
    return spark.read.parquet(output)


# Two bases of polynomial hashes, with their inverses modulo 2^64; together they give keys of 128 bits.
_BASES = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], np.uint64)
_INVERSES = np.array([pow(int(b), -1, 1 << 64) for b in _BASES], np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def edit_keys(word: str, offers: bool) -> np.ndarray:
    """Keys of a word, one row each: a word that asks shares one with a word that offers if they are one edit apart.

    Three kinds of keys cover the edits: the word meant without one character is
    the mistake; the mistake without one character, or with two neighbours
    swapped, is the word meant; and both are equal but for one place. Their
    number, and the time, grow with the length of the word.
    """
    codes = _mixed(np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1))[:, None]
    n = len(codes)
    powers = np.multiply.accumulate(np.concatenate([np.ones((1, 2), np.uint64), np.repeat(_BASES[None], n, 0)]))
    terms = codes * powers[:n]
    before = np.concatenate([np.zeros((1, 2), np.uint64), np.cumsum(terms, axis=0, dtype=np.uint64)])
    whole = before[-1:]
    shorter = before[:-1] + (whole - before[1:]) * _INVERSES
    places = np.arange(n, dtype=np.uint64)[:, None]

    def key(hashes: np.ndarray, kind: int, length: int) -> np.ndarray:
        return _mixed(hashes * np.uint64(3) + np.uint64(kind + 4 * length))

    replaced = _mixed(key(shorter, 0, n) + places * np.uint64(0x94D049BB133111EB))
    if offers:
        return np.concatenate([replaced, key(shorter, 1, n - 1), key(whole, 2, n)])
    gap = codes[1:] - codes[:-1]
    swapped = (whole + gap * (powers[: n - 1] - powers[1:n]))[(gap != 0)[:, 0]]
    return np.concatenate([replaced, key(whole, 1, n), key(shorter, 2, n - 1), key(swapped, 2, n)])


def _keys(offers: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found = [np.unique(edit_keys(w, offers), axis=0) for w in part.column("word").to_pylist()]
                row = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
                keys = np.concatenate(found).view(np.int64)
                columns = [part.column("word").take(row), part.column("cnt").take(row), pa.array(keys[:, 0].copy()), pa.array(keys[:, 1].copy())]
                yield pa.RecordBatch.from_arrays(columns, ["word", "cnt", "k1", "k2"])

    return run


def misspellings(lines: DataFrame, times: int = 100) -> DataFrame:
    """Words that another word, one edit away and at least ``times`` as frequent, was probably meant by.

    ``(word, cnt, suggestion, suggestion_cnt)`` with the most frequent such word, the first
    by bytes among equals. An edit adds, drops or replaces a character or swaps
    two neighbours. Words are never compared in pairs: of all words that offer a
    key only the most frequent is kept, as no other could be the suggestion.
    """
    schema = "word string, cnt bigint, k1 bigint, k2 bigint"
    counts = materialize(word_counts(lines), "words")
    best = F.min(F.struct((-F.col("cnt")).alias("order"), F.col("word").alias("suggestion"))).alias("best")
    offers = counts.where(F.col("cnt") >= times).mapInArrow(_keys(True), schema).groupBy("k1", "k2").agg(best)
    most = counts.agg(F.max("cnt")).first()[0] or 0
    asks = counts.where(F.col("cnt") * times <= most).mapInArrow(_keys(False), schema)
    meant = asks.join(offers, ["k1", "k2"]).where(-F.col("best.order") >= F.col("cnt") * times)
    return meant.groupBy("word", "cnt").agg(F.min("best").alias("best")).select(
        "word", "cnt", "best.suggestion", (-F.col("best.order")).alias("suggestion_cnt")
    )


def essay_misspellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likely spelling mistakes of all essays, each with the word that was probably meant."""
    return misspellings(read_table(spark, tables_dir, ESSAYS, ["line"]))
