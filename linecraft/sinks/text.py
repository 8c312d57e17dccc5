"""Text sinks: every job replaces its output folder and writes one line per row.

Output is plain UTF-8 text with ``\\n`` line ends and no quoting, so values
that hold spaces, quotes or commas are written exactly as they are. Sorted
outputs keep their order through the write: the sort is the last step before
the writer, and files are named by task number, so reading a folder's files in
name order and concatenating them gives the sorted order.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from linecraft.session import fresh_folder
from linecraft.sinks.outputs import check_no_overlap, located, replace_folder

# Spark names output files part-NNNNN by task number; beyond this many the
# names no longer sort in task order.
MAX_ORDERED_FILES = 99_999

# Most ranges that a single output file is sorted in; each is sorted by its own task.
SINGLE_FILE_RANGES = 200


def _ordered_partitions(df: DataFrame, files: int | None) -> int:
    wanted = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if wanted > MAX_ORDERED_FILES:
        raise ValueError(f"{wanted} ordered files: names sort in order up to {MAX_ORDERED_FILES} only")
    return max(1, wanted)


def _replace(writer: DataFrameWriter, path: str) -> None:
    replace_folder(path, lambda: writer.mode("overwrite").text(path))


def write_lines(
    df: DataFrame, path: str, line: Column | str = "line", inputs: Sequence[str] = (), single_file: bool = False
) -> None:
    """Replace ``path`` with one text line per row, written in parallel.

    A text file cannot hold a NULL line (the writer would turn it into an
    empty line), so rows whose value is NULL are not written. ``single_file``
    merges the rows into one file, written by one task.
    """
    check_no_overlap(path, inputs)
    col = F.col(line) if isinstance(line, str) else line
    rows = df.select(col.alias("value")).where(F.col("value").isNotNull())
    if single_file:
        rows = rows.coalesce(1)
    _replace(rows.write, path)


def write_key_values(
    df: DataFrame, path: str, key: str, value: str, sep: str = "\t", inputs: Sequence[str] = ()
) -> None:
    """Replace ``path`` with unquoted ``key<sep>value`` lines (a CSV writer would quote)."""
    line = F.concat_ws(sep, F.col(key), F.col(value).cast("string"))
    write_lines(df, path, line, inputs)


def _appended(ordered: DataFrame) -> DataFrame:
    """A range-sorted table's lines in one partition, in the same order.

    The sorted ranges are written by their own tasks. One task then reads
    them one after another, so it neither sorts nor holds the rows.
    """
    spark = ordered.sparkSession
    path = fresh_folder(spark, "sorted-ranges")
    ordered.write.parquet(path)
    found, system = located(path)
    names = sorted(s.getPath().getName() for s in system.listStatus(found))
    ranges = [spark.read.schema("value string").parquet(f"{path}/{name}") for name in names if name.startswith("part-")]
    return reduce(DataFrame.unionAll, ranges).coalesce(1)


def _sorted_values(
    df: DataFrame, order: Sequence[Column], line: Column | str, partitions: int | None = None
) -> DataFrame:
    """The lines as ``value``, in one total order over the partitions.

    The line is put together after the sort, so its text isn't shuffled a
    second time beside the columns that it is made of.
    """
    if partitions:
        ordered = df.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    else:
        ordered = df.orderBy(*order)
    col = F.col(line) if isinstance(line, str) else line
    return ordered.select(col.alias("value"))


def write_sorted_lines(
    df: DataFrame,
    path: str,
    order: Sequence[Column],
    line: Column | str = "line",
    files: int | None = None,
    inputs: Sequence[str] = (),
) -> None:
    """Replace ``path`` with lines in one total order.

    The rows are range-partitioned on the sort order (boundaries sampled from
    the data) and each task writes one contiguous range, so the files in name
    order form the total order and the sort runs in parallel. Ties in the sort
    columns spread over tasks as long as the order ends with a distinguishing
    column. ``files=1`` appends the sorted ranges to a single file.
    """
    check_no_overlap(path, inputs)
    partitions = _ordered_partitions(df, None if files == 1 else files)
    if files == 1:
        values = _appended(_sorted_values(df, order, line, min(SINGLE_FILE_RANGES, partitions)))
    else:
        values = _sorted_values(df, order, line, partitions if files else None)
    _replace(values.write, path)


def write_banded_lines(
    df: DataFrame,
    path: str,
    band: str,
    order: Sequence[Column],
    line: Column | str = "line",
    inputs: Sequence[str] = (),
) -> None:
    """Replace ``path`` with one ``band=N`` folder per non-empty band.

    Inside each folder the files in name order hold the band's rows in
    ``order``. Rows are range-partitioned on ``(band, *order)``, so a large
    band is spread over many tasks instead of one task per band, and the
    writer finds its input already sorted by band and does not sort again.
    """
    check_no_overlap(path, inputs)
    col = F.col(line) if isinstance(line, str) else line
    keys = [F.col(band), *order]
    _ordered_partitions(df, None)
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    _replace(ordered.select(band, col.alias("value")).write.partitionBy(band), path)
