"""Text-file sources: delivered lines, tagged inputs and exact line positions.

``spark.read.text`` already does what a landing reader needs: it reads a file,
a folder or a glob, accepts LF, CR and CRLF line ends, decompresses by file
suffix (``.gz``, ``.bz2``, ...) and skips files whose names start with ``_``
or ``.``. The readers here add the file path, input tags and line numbers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.functions import compact_fields, field
from linecraft.session import BROADCAST_LIMIT_BYTES

LEFT_TAG = 1
RIGHT_TAG = 2

# Generous size of one broadcast row of the block table: five 64-bit numbers.
BLOCK_ROW_BYTES = 80


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _plain_path(uri: str) -> Column:
    """The path that Spark names by a URI, in which a plus sign is a plain plus sign."""
    return F.url_decode(F.replace(F.col(uri), F.lit("+"), F.lit("%2B")))


def read_lines(spark: SparkSession, paths: str | Sequence[str], recursive: bool = True) -> DataFrame:
    """One row per line of every file under ``paths``: ``(file_path, line)``.

    Several paths are read as one input and duplicates stay (UNION ALL).
    ``recursive`` reads nested folders without turning ``key=value`` folder
    names into columns.
    """
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    return reader.text(_as_list(paths)).select(_plain_path("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))


def tag_by_path(df: DataFrame, marker: str = "stu", path_col: str = "file_path") -> DataFrame:
    """Add ``tag``: 1 (left) if the full file path contains ``marker``, else 2.

    The test is a case-sensitive substring test on the whole path, so any
    folder name containing the marker puts its lines on the left.
    """
    tag = F.when(F.col(path_col).contains(marker), F.lit(LEFT_TAG)).otherwise(F.lit(RIGHT_TAG))
    return df.withColumn("tag", tag.cast("tinyint"))


def tagged_union(inputs: Mapping[int, DataFrame]) -> DataFrame:
    """Combine inputs into one, each row tagged by the input it came from."""
    parts = [df.select(F.lit(tag).cast("tinyint").alias("tag"), *df.columns) for tag, df in inputs.items()]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def read_tagged(spark: SparkSession, inputs: Mapping[int, str | Sequence[str]]) -> DataFrame:
    """Read each input path with its own tag: ``{1: students, 2: records}``."""
    return tagged_union({tag: read_lines(spark, paths) for tag, paths in inputs.items()})


def read_numbered_lines(
    spark: SparkSession,
    path: str | Sequence[str],
    restart_by: Sequence[str] = (),
    recursive: bool = False,
    line_sep: str | None = "\n",
    per_file: bool = False,
) -> DataFrame:
    """Read text files back with each line's exact position as ``pos``.

    Files are taken in path order and lines in file order; ``pos`` is
    1-based and restarts for each value of the ``restart_by`` columns (for
    example the ``band=N`` folders of a partitioned output), or for each file
    with ``per_file``. ``line_sep``
    ``'\\n'`` reads files this library wrote, whose values may hold a CR;
    ``None`` accepts LF, CR and CRLF as delivered files use.

    Each scan task reads whole blocks in order, so a line's sequence number
    minus the first sequence number of its block is its place in the block.
    Block sizes are summed in path order over the small table of blocks (one
    row per input split), which gives every block its starting offset; no
    step sorts or gathers the lines themselves. The block table has at most
    one row per input file plus one per scan partition; it is broadcast as
    four numbers per block (a 64-bit hash of the path stands in for it) when
    that bound fits the broadcast limit, so the lines are never shuffled.
    """
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    scan = reader.text(_as_list(path))
    max_blocks = len(scan.inputFiles()) + scan.rdd.getNumPartitions()
    raw = scan.select(
        *restart_by,
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("seq"),
        F.col("value").alias("line"),
    )
    block_keys = [*restart_by, "uri", "block_start"]
    blocks = raw.groupBy(*block_keys).agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("first_seq"))
    blocks = blocks.withColumn("file_path", _plain_path("uri"))
    groups = [*restart_by, "file_path"] if per_file else list(restart_by)
    order = Window.partitionBy(*groups).orderBy("file_path", "block_start")
    blocks = blocks.withColumn(
        "offset", F.coalesce(F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    # The broadcast side identifies a block by its scan task (the upper bits of
    # the sequence number), a 64-bit hash of its path and its start offset.
    join_keys = [*restart_by, "_task", "_file", "block_start"]
    small = blocks.select(
        *restart_by,
        F.shiftright("first_seq", 33).alias("_task"),
        F.xxhash64("uri").alias("_file"),
        "block_start",
        "first_seq",
        "offset",
    )
    if max_blocks * BLOCK_ROW_BYTES <= BROADCAST_LIMIT_BYTES:
        small = F.broadcast(small)
    lines = raw.withColumn("_task", F.shiftright("seq", 33)).withColumn("_file", F.xxhash64("uri"))
    pos = (F.col("offset") + F.col("seq") - F.col("first_seq") + 1).cast("bigint")
    return lines.join(small, join_keys).select(*restart_by, _plain_path("uri").alias("file_path"), pos.alias("pos"), "line")


def read_lookup(spark: SparkSession, path: str | None, sep: str = ",") -> DataFrame:
    """Load a key-name side file: ``(key, name, file_path, line_no)``.

    Lines are split with the compact rule (empty fields removed); lines with
    fewer than two fields are skipped and fields after the second ignored.
    With no side file, or a path that does not exist, the table is empty, so
    an enrichment yields no rows.
    """
    schema = "key string, name string, file_path string, line_no bigint"
    if not path:
        return spark.createDataFrame([], schema)
    try:
        lines = read_numbered_lines(spark, path, recursive=True, line_sep=None)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)
    return lookup_entries(lines.withColumnRenamed("pos", "line_no"), sep)


def lookup_entries(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Key-name rows of a side input with ``file_path``, ``line_no`` and ``line``."""
    fields = compact_fields("line", sep)
    return (
        lines.select("file_path", "line_no", fields.alias("f"))
        .where(F.size("f") >= 2)
        .select(field("f", 0).alias("key"), field("f", 1).alias("name"), "file_path", "line_no")
    )


def read_key_values(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Read ``key<sep>value`` lines back as ``(key, value)``.

    The value is the text after the last separator, so keys may themselves
    hold the separator, quotes or spaces; nothing is unquoted.
    """
    value = F.substring_index("line", sep, -1)
    key = F.left(F.col("line"), F.length("line") - F.length(value) - len(sep))
    return read_numbered_lines(spark, path).select(key.alias("key"), value.alias("value"))
