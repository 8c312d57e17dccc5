"""Score jobs over ``label,score`` lines: validation, sorts, bands and totals.

A score line is kept when its positional split on ``,`` (trailing empty
fields dropped) has exactly two fields; others are dropped silently. The
score, field 1, must then be a signed 64-bit decimal integer: by default a
kept line that is not fails the whole job before anything is written, while
the lenient and streaming jobs quarantine it instead.

Sorted outputs are written as text and read back, so the ``pos`` they report
is the line's observed place in the written files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.functions import field, parse_long, positional_fields
from linecraft.operators import checked_sum, descending, join_names, last_per_key, materialize, require_fields, with_band, with_long_key
from linecraft.operators.ranking import value_places
from linecraft.session import fresh_folder
from linecraft.sinks import write_banded_lines, write_sorted_lines, write_table
from linecraft.sources import SCORES, file_order, read_numbered_lines, read_table, table_path

STATUS_OK = "ok"

# A score label: T<term>-<exam>-<student number>.
LABEL = r"(?s)^T([0-9]+)-([^-]+)-(.+)\z"


def score_lines(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The score landing table with ``columns`` (``line`` always included)."""
    return read_table(spark, tables_dir, SCORES, [*columns, "line"])


def valid_scores(lines: DataFrame, on_error: str = "fail") -> DataFrame:
    """Kept score lines with ``label`` (field 0) and ``sort_key`` (field 1).

    NULL lines and lines without exactly two positional fields are dropped.
    ``on_error`` decides what a malformed score does: ``'fail'`` the job,
    ``'drop'`` the line, ``'keep'`` the line with a NULL ``sort_key``.
    """
    df = lines.where(F.col("line").isNotNull()).withColumn("fields", positional_fields("line"))
    df = require_fields(df, "fields", 2, 2)
    df = with_long_key(df, "fields", 1, on_error, out="sort_key")
    return df.withColumn("label", field("fields", 0)).drop("fields")


def read_sorted_scores(spark: SparkSession, output: str, restart_by: tuple[str, ...] = ()) -> DataFrame:
    """Read written score lines back as ``(*restart_by, pos, sort_key, line)``."""
    back = read_numbered_lines(spark, output, restart_by)
    key = parse_long(field(positional_fields("line"), 1))
    return back.select(*restart_by, "pos", key.alias("sort_key"), "line")


def sort_scores(
    spark: SparkSession, lines: DataFrame, output: str, files: int | None = 1, inputs: tuple[str, ...] = ()
) -> DataFrame:
    """Sort kept score lines by score descending (ties by line) and write them.

    ``files=1`` writes one file; ``files=n`` writes n range-partitioned files
    that together form the same total order. Returns ``(pos, sort_key, line)``
    read back from the output.
    """
    kept = valid_scores(lines)
    write_sorted_lines(kept, output, descending(), line="line", files=files, inputs=inputs)
    return read_sorted_scores(spark, output)


def band_scores(
    spark: SparkSession,
    lines: DataFrame,
    output: str,
    bands: int = 3,
    max_value: int = 100,
    inputs: tuple[str, ...] = (),
) -> DataFrame:
    """Write kept score lines into ``band=N`` folders, each sorted descending.

    A score below the lowest band fails the job. Returns
    ``(band, pos, sort_key, line)`` read back, ``pos`` counted per band.
    """
    kept = with_band(valid_scores(lines), "sort_key", bands, max_value)
    write_banded_lines(kept, output, "band", descending(), line="line", inputs=inputs)
    back = read_sorted_scores(spark, output, ("band",))
    return back.select(F.col("band").cast("int").alias("band"), "pos", "sort_key", "line")


def _inputs(tables_dir: str) -> tuple[str, ...]:
    return (table_path(tables_dir, SCORES),)


def global_sort(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Descending score sort of the score table into one output file."""
    output = output or fresh_folder(spark, "global-sort")
    return sort_scores(spark, score_lines(spark, tables_dir), output, 1, _inputs(tables_dir))


def sort_parallel_total(
    spark: SparkSession, tables_dir: str, output: str | None = None, files: int | None = None
) -> DataFrame:
    """Descending score sort into several files forming one total order.

    Boundaries between files are sampled from the data, so every file is
    written by its own task; ``files`` defaults to the shuffle partitions.
    """
    output = output or fresh_folder(spark, "parallel-sort")
    files = files or max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return sort_scores(spark, score_lines(spark, tables_dir), output, files, _inputs(tables_dir))


def banded_sort(
    spark: SparkSession, tables_dir: str, output: str | None = None, bands: int = 3, max_value: int = 100
) -> DataFrame:
    """Three fixed score bands (or ``bands`` up to ``max_value``), each sorted descending."""
    output = output or fresh_folder(spark, "banded-sort")
    return band_scores(spark, score_lines(spark, tables_dir), output, bands, max_value, _inputs(tables_dir))


def banded_sort_five_bands(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The banded sort with five bands and a cap of 250."""
    return banded_sort(spark, tables_dir, output, bands=5, max_value=250)


def global_sort_lenient(
    spark: SparkSession, tables_dir: str, output: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Descending global sort that quarantines malformed scores instead of failing.

    Two-field lines whose score is not a 64-bit integer are written with their
    ``line_id`` as Parquet to ``quarantine``; the rest are sorted and written
    as in the strict sort. The score table is read and parsed once.
    """
    output = output or fresh_folder(spark, "lenient-sort")
    quarantine = quarantine or fresh_folder(spark, "lenient-sort-quarantine")
    checked = materialize(valid_scores(score_lines(spark, tables_dir, "line_id"), on_error="keep"), "parsed-scores")
    write_table(checked.where(F.col("sort_key").isNull()).select("line_id", "line"), quarantine, _inputs(tables_dir))
    kept = checked.where(F.col("sort_key").isNotNull())
    write_sorted_lines(kept, output, descending(), line="line", files=None, inputs=_inputs(tables_dir))
    return read_sorted_scores(spark, output)


def score_fields_positional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each score line's positional fields: ``(line_id, fields)``."""
    return score_lines(spark, tables_dir, "line_id").select("line_id", positional_fields("line").alias("fields"))


def classify_scores(lines: DataFrame) -> DataFrame:
    """``(line_id, n_fields, status, sort_key)`` for every score line.

    ``status`` is ``'null'``, ``'field_count'`` (not exactly two fields),
    ``'bad_number'`` or ``'ok'``; ``sort_key`` is set only for ``'ok'``.
    """
    fields = positional_fields("line")
    n_fields = F.when(F.col("line").isNotNull(), F.size(fields)).cast("int")
    key = parse_long(field(fields, 1))
    status = (
        F.when(F.col("line").isNull(), F.lit("null"))
        .when(n_fields != 2, F.lit("field_count"))
        .when(key.isNull(), F.lit("bad_number"))
        .otherwise(F.lit(STATUS_OK))
    )
    classified = lines.select("line_id", "line", n_fields.alias("n_fields"), status.alias("status"), key.alias("_key"))
    return classified.withColumn("sort_key", F.when(F.col("status") == STATUS_OK, F.col("_key"))).drop("_key")


def score_line_validation(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Classify every score line and write the lines that are not ``'ok'`` to ``quarantine``."""
    quarantine = quarantine or fresh_folder(spark, "score-quarantine")
    classified = classify_scores(score_lines(spark, tables_dir, "line_id"))
    write_table(classified.where(F.col("status") != STATUS_OK), quarantine, _inputs(tables_dir))
    return classified.select("line_id", "n_fields", "status", "sort_key")


def score_band_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, sort_key, band)`` for every kept score line, three bands up to 100."""
    kept = with_band(valid_scores(score_lines(spark, tables_dir, "line_id")))
    return kept.select("line_id", "sort_key", "band")


def score_band_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per non-empty band with the band's lowest and highest score."""
    kept = with_band(valid_scores(score_lines(spark, tables_dir)))
    return kept.groupBy("band").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("sort_key").alias("min_key"), F.max("sort_key").alias("max_key")
    )


def score_label_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label: kept lines and the 64-bit sum of their scores."""
    kept = valid_scores(score_lines(spark, tables_dir))
    return kept.groupBy("label").agg(F.count(F.lit(1)).alias("n_lines"), checked_sum("sort_key").alias("total"))


def latest_score_per_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each label's last kept line in file order, so re-sent lines replace earlier ones."""
    kept = valid_scores(score_lines(spark, tables_dir, "line_id", "file_path", "line_no"))
    return last_per_key(kept, "label", ["sort_key", "line", "line_id"], file_order())


def band_boundaries(kept: DataFrame, parts: int = 3, accuracy: int = 10_000) -> DataFrame:
    """Scores that split kept lines, ordered descending, into ``parts`` near-equal ranges.

    Uses a mergeable quantile summary (one partial aggregate per task), whose
    rank error is at most ``n / accuracy``. Boundary i has about ``i n / parts``
    lines above it.
    """
    quantiles = [1 - i / parts for i in range(1, parts)]
    summary = kept.agg(F.percentile_approx("sort_key", quantiles, accuracy).alias("q"))
    return summary.select(F.posexplode("q").alias("i", "sort_key")).select(
        (F.col("i") + 1).cast("int").alias("boundary_no"), F.col("sort_key").cast("bigint")
    )


def approx_band_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two data-driven score boundaries for a three-way parallel total sort."""
    return band_boundaries(valid_scores(score_lines(spark, tables_dir)))


def exam_score_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exam named in the score labels: kept lines, distinct students, score total and range.

    Labels look like ``T<term>-<exam>-<student number>``; kept score lines
    whose label does not have that shape are left out. Malformed scores fail
    the job as in the sorts.
    """
    kept = valid_scores(score_lines(spark, tables_dir)).where(
        # The score comes first, so that a malformed one fails whatever its label.
        F.col("sort_key").isNotNull() & F.col("label").rlike(LABEL)
    )
    parts = kept.select(
        F.regexp_extract("label", LABEL, 2).alias("exam"),
        F.regexp_extract("label", LABEL, 3).alias("student"),
        "sort_key",
    )
    return parts.groupBy("exam").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("student").alias("n_students"),
        checked_sum("sort_key").alias("total"),
        F.min("sort_key").alias("min_score"),
        F.max("sort_key").alias("max_score"),
    )


# A score label whose parts are all numbers.
NUMBERED_LABEL = r"^T([0-9]+)-([0-9]+)-([0-9]+)\z"


def exam_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each student stands in every exam, next to their standing in the exam before.

    ``(term, exam, student, score, share_below, prev_share_below)``: the share of
    all students of the exam with a lower score. A student's last line for an
    exam counts; labels of another shape are left out, and a malformed score
    fails the job.
    """
    kept = valid_scores(score_lines(spark, tables_dir, "line_id", "file_path", "line_no"))
    part = {name: F.regexp_extract("label", NUMBERED_LABEL, i + 1) for i, name in enumerate(("term", "exam", "student"))}
    sat = kept.where(F.col("sort_key").isNotNull() & F.col("label").rlike(NUMBERED_LABEL)).select(
        part["term"].try_cast("bigint").alias("term"), part["exam"].try_cast("bigint").alias("exam"), part["student"].alias("student"),
        "sort_key", "file_path", "line_no", "line_id",
    ).where("term IS NOT NULL AND exam IS NOT NULL")
    last = last_per_key(sat, ["term", "exam", "student"], ["sort_key"], F.struct("file_path", "line_no", "line_id"))
    last = materialize(last.withColumn("_exam", F.concat_ws("-", "term", "exam")), "exam-scores")
    places = value_places(last, "_exam", "sort_key")
    students = last.groupBy("_exam").agg(F.count(F.lit(1)).alias("_all"))
    below = (F.col("_all") - F.col("place") + 1 - F.col("n")) / F.col("_all")
    value = F.concat_ws(":", "_exam", "sort_key").alias("_value")
    shares = materialize(places.join(students, "_exam").select(value, below.alias("share_below")), "shares")
    before = F.lag("share_below").over(Window.partitionBy("student").orderBy("term", "exam"))
    return join_names(last.withColumn("_value", value), shares, "_value").select(
        "term", "exam", "student", F.col("sort_key").alias("score"), "share_below", before.alias("prev_share_below")
    )
