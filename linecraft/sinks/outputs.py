"""Output folders that a job may replace: overlap checks and ownership markers.

Every job replaces its output. So that no delivered folder given by mistake is
deleted, a folder with files in it is replaced only if an earlier run of this
library wrote it. Two empty files say so: one inside a finished output, and one
beside a folder while it is being written. The second outlives a run that was
killed half-way, so that the next run can replace what is left.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

#: File that marks a folder as output of this library.
MARKER = "_linecraft_output"


def located(path: str):
    """The Hadoop path of ``path`` and its file system."""
    spark = SparkSession.active()
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = found.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.makeQualified(found), system


def _places(path: str) -> list[str]:
    """Full addresses of what ``path``, which may hold wildcards, stands for."""
    found, system = located(path)
    places = [str(s.getPath()) for s in system.globStatus(found) or []] or [str(found)]
    local = [os.path.realpath(p.removeprefix("file:")) if p.startswith("file:/") else p for p in places]
    return [p.rstrip("/") + "/" for p in local]


def inside(folder, name: str):
    """The Hadoop path of ``name`` in ``folder``."""
    return SparkSession.active()._jvm.org.apache.hadoop.fs.Path(folder, name)


def _unfinished_marker(folder):
    """The file beside ``folder`` that says it is being written; readers skip names that begin with a dot."""
    return inside(folder.getParent(), f".{folder.getName()}{MARKER}")


def _written_by_spark(name: str) -> bool:
    return name.startswith(("_", ".", "part-")) or "=" in name


def check_no_overlap(output: str, inputs: Sequence[str] = ()) -> None:
    """Refuse an output that overlaps an input or wasn't written by this library.

    Replacing an output deletes the folder before the job runs. An output that
    is, contains or lies inside an input would destroy that input. A folder with
    files in it is replaced only if it carries the marker of an earlier output,
    or if a run that never finished left it.
    """
    (out,) = _places(output)[:1]
    for source in inputs:
        if any(out.startswith(place) or place.startswith(out) for place in _places(source)):
            raise ValueError(f"output {output!r} overlaps input {source!r}")
    found, system = located(output)
    if not system.exists(found):
        return
    if not system.getFileStatus(found).isDirectory():
        raise ValueError(f"output {output!r} is a file, not a folder")
    names = [s.getPath().getName() for s in system.listStatus(found)]
    if not names or MARKER in names:
        return
    if system.exists(_unfinished_marker(found)) and all(map(_written_by_spark, names)):
        return
    raise ValueError(f"output {output!r} holds {names[0]!r} and isn't marked as job output; not replacing it")


def replace_folder(path: str, write: Callable[[], None]) -> None:
    """Run ``write``, which replaces the folder ``path``, and mark the folder as job output."""
    found, system = located(path)
    unfinished = _unfinished_marker(found)
    system.create(unfinished, True).close()
    write()
    system.create(inside(found, MARKER), True).close()
    system.delete(unfinished, False)


def write_table(df: DataFrame, path: str, inputs: Sequence[str] = (), partition_by: Sequence[str] = ()) -> None:
    """Replace ``path`` with ``df`` as a Parquet table."""
    check_no_overlap(path, inputs)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    replace_folder(path, lambda: writer.parquet(path))
