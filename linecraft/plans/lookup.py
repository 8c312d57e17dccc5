"""Roster lookups: current names per student and enrichment of exam records.

Roster and record lines are split with the compact rule (empty fields
removed, later fields shift left). A roster line with two or more fields maps
its field 0 (student number) to field 1 (name); the last such line of a key
in file order is the current one, even when its name is blank, so a blank
correction hides an earlier good name.

Enrichment keeps a record when its field 0 has a current, non-blank name and
emits ``key, name, f1, f2``. The strict job fails on an empty or only-comma
record line (it has no key) and on an enriched record with fewer than three
fields; the lenient job quarantines those lines instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.functions import compact_fields, fail_when, field, is_blank
from linecraft.operators import BROADCAST_LIMIT_BYTES, current_values, enrich, join_names, materialize, usable_names
from linecraft.operators.changes import value_changes
from linecraft.session import fresh_folder
from linecraft.sinks import write_sorted_lines, write_table
from linecraft.sources import RECORDS, ROSTER, file_order, read_numbered_lines, read_table, table_path

ENRICHED_COLUMNS = ("key", "name", "f1", "f2")


def roster_entries(roster: DataFrame) -> DataFrame:
    """Roster lines with two or more compact fields as ``key`` and ``name`` rows.

    Other columns of ``roster`` (positions, ids) are kept.
    """
    extra = [c for c in roster.columns if c != "line"]
    fields = compact_fields("line")
    return (
        roster.where(F.col("line").isNotNull())
        .select(*extra, fields.alias("_f"))
        .where(F.size("_f") >= 2)
        .select(field("_f", 0).alias("key"), field("_f", 1).alias("name"), *extra)
    )


def current_names(entries: DataFrame, order: Column | None = None) -> DataFrame:
    """``(key, name)`` from each key's last entry by ``order`` (file order by default)."""
    return current_values(entries, order if order is not None else file_order())


def probe(records: DataFrame, on_error: str = "fail") -> DataFrame:
    """Non-NULL record lines with compact fields ``_f`` and ``key`` (field 0).

    An empty or only-comma line has no key: it fails the job with
    ``on_error='fail'`` and gets a NULL key otherwise.
    """
    fields = compact_fields("line")
    df = records.where(F.col("line").isNotNull()).withColumn("_f", fields)
    key = field("_f", 0)
    if on_error == "fail":
        key = fail_when(F.size("_f") == 0, F.concat(F.lit("record line has no key: '"), F.col("line"), F.lit("'")), key)
    return df.withColumn("key", key)


def enriched(
    records: DataFrame, names: DataFrame, on_error: str = "fail", limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Records joined with usable names: ``key, name, f1, f2`` plus the record's columns.

    With ``on_error='fail'`` an enriched record with fewer than three fields
    fails the job; otherwise ``f2`` is NULL for it and callers route it.
    """
    probed, names = probe(records, on_error), materialize(usable_names(names), "names")
    if on_error == "fail" and names.isEmpty():
        # Spark skips the records of a join with an empty side, and with them the check of their keys.
        probed.select("key").write.format("noop").mode("overwrite").save()
    joined = join_names(probed, names, "key", limit_bytes)
    fields = F.col("_f")
    if on_error == "fail":
        # Both fields come from the checked array, so the check holds whichever of them a job reads.
        message = F.concat(F.lit("record line has fewer than three fields: "), F.col("line"))
        # Naming the name keeps a later filter on them above the join: unmatched records may be short.
        fields = fail_when((F.size("_f") < 3) & F.col("name").isNotNull(), message, fields)
    return joined.withColumn("f1", field(fields, 1)).withColumn("f2", field(fields, 2))


def lookup_rows(records: DataFrame, entries: DataFrame, order: Column | None = None) -> DataFrame:
    """Strict lookup join of record lines with roster entries: ``(key, name, f1, f2)``."""
    return enriched(records, current_names(entries, order)).select(*ENRICHED_COLUMNS)


def enriched_line() -> Column:
    """The output line of an enriched record: ``key,name,f1,f2``."""
    return F.concat_ws(",", *ENRICHED_COLUMNS)


def read_enriched(spark: SparkSession, output: str) -> DataFrame:
    """Read ``key,name,f1,f2`` lines back; no field can hold a comma."""
    parts = F.split(F.col("line"), ",", -1)
    return read_numbered_lines(spark, output).select(
        *[field(parts, i).alias(name) for i, name in enumerate(ENRICHED_COLUMNS)]
    )


def write_enriched(rows: DataFrame, output: str, inputs: tuple[str, ...] = ()) -> None:
    """Write ``key,name,f1,f2`` lines ascending by the whole line in byte order."""
    keyed = rows.withColumn("_line", enriched_line())
    write_sorted_lines(keyed, output, [F.col("_line").asc()], line="_line", inputs=inputs)


def _roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ROSTER, ["line_id", "file_path", "line_no", "line"])


def _records(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, RECORDS, [*columns, "line"])


def _inputs(tables_dir: str) -> tuple[str, ...]:
    return (table_path(tables_dir, ROSTER), table_path(tables_dir, RECORDS))


def enrich_with_names(
    spark: SparkSession, records: DataFrame, entries: DataFrame, output: str, order: Column | None = None,
    inputs: tuple[str, ...] = (),
) -> DataFrame:
    """Run the strict lookup join, write its lines and read them back."""
    write_enriched(lookup_rows(records, entries, order), output, inputs)
    return read_enriched(spark, output)


def lookup_join(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Add each student's current roster name to every exam record line.

    Writes ``key,name,f1,f2`` lines in byte order and returns them read back.
    """
    output = output or fresh_folder(spark, "lookup-join")
    entries = roster_entries(_roster(spark, tables_dir))
    return enrich_with_names(spark, _records(spark, tables_dir), entries, output, inputs=_inputs(tables_dir))


def lookup_join_lenient(
    spark: SparkSession, tables_dir: str, output: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """The lookup join with the lines that would fail it written to a quarantine table.

    Quarantined: empty or only-comma record lines (reason ``'empty'``) and
    enriched records with fewer than three fields (``'short'``), as Parquet
    rows ``(line_id, line, reason)``. The records are read and joined once;
    both outputs are written from that result.
    """
    output = output or fresh_folder(spark, "lenient-lookup")
    quarantine = quarantine or fresh_folder(spark, "lenient-lookup-quarantine")
    records = _records(spark, tables_dir, "line_id")
    names = current_names(roster_entries(_roster(spark, tables_dir)))
    joined = enrich(probe(records, "keep"), usable_names(names), how="left")
    reason = F.when(F.col("key").isNull(), "empty").when(F.size("_f") < 3, "short")
    rows = materialize(
        joined.where(F.col("key").isNull() | F.col("name").isNotNull()).select(
            "line_id", "line", "key", "name", field("_f", 1).alias("f1"), field("_f", 2).alias("f2"), reason.alias("reason")
        ),
        "judged-records",
    )
    write_table(rows.where(F.col("reason").isNotNull()).select("line_id", "line", "reason"), quarantine, _inputs(tables_dir))
    write_enriched(rows.where(F.col("reason").isNull()), output, _inputs(tables_dir))
    return read_enriched(spark, output)


def rejected_records(records: DataFrame, names: DataFrame) -> DataFrame:
    """``(line_id, line, reason)`` for every record the lookup join does not emit.

    ``reason`` is ``'null'``, ``'empty'`` (no key), ``'no_entry'`` or
    ``'blank_name'``; ``names`` holds every current name, blank or not.
    """
    fields = compact_fields("line")
    probed = records.select("line_id", "line", fields.alias("_f")).withColumn(
        "key", F.when(F.size("_f") > 0, field("_f", 0))
    )
    joined = enrich(probed, names, "key", how="left")
    reason = (
        F.when(F.col("line").isNull(), F.lit("null"))
        .when(F.col("key").isNull(), F.lit("empty"))
        .when(F.col("name").isNull(), F.lit("no_entry"))
        .when(is_blank("name"), F.lit("blank_name"))
    )
    return joined.select("line_id", "line", reason.alias("reason")).where(F.col("reason").isNotNull())


def lookup_join_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exam record lines the roster enrichment drops, each with its reason."""
    names = current_names(roster_entries(_roster(spark, tables_dir)))
    return rejected_records(_records(spark, tables_dir, "line_id"), names)


def current_roster_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exam records with their current roster name, blank names kept: ``(line_id, key, name, line)``."""
    names = current_names(roster_entries(_roster(spark, tables_dir)))
    probed = probe(_records(spark, tables_dir, "line_id"), "keep")
    return enrich(probed, names, "key").select("line_id", "key", "name", "line")


def roster_current_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(key, name)`` for each student whose last roster name is not blank."""
    return usable_names(current_names(roster_entries(_roster(spark, tables_dir))))


def roster_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student numbers whose roster lines give two or more distinct names, with the winner."""
    entries = roster_entries(_roster(spark, tables_dir))
    return (
        entries.groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("name").alias("n_names"),
            F.max_by("name", file_order()).alias("last_name"),
        )
        .where(F.col("n_names") >= 2)
    )


def roster_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a student's roster name in file order, to audit corrections and blank overrides.

    ``(key, change_no, line_id, old_name, new_name, is_blank)``: one row per
    line whose name differs from that of the student's line before.
    """
    entries = roster_entries(_roster(spark, tables_dir))
    return value_changes(entries, "key", "name", ["file_path", "line_no", "line_id", "name"]).select(
        "key",
        "change_no",
        "line_id",
        F.col("old_value").alias("old_name"),
        F.col("name").alias("new_name"),
        is_blank("name").alias("is_blank"),
    )


def roster_lookup_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The roster as lookup rows: ``(file_path, line_no, key, name)``."""
    return roster_entries(_roster(spark, tables_dir)).select("file_path", "line_no", "key", "name")


def record_fields_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(line_id, fields)``: each exam record line split with empty fields removed."""
    return _records(spark, tables_dir, "line_id").select("line_id", compact_fields("line").alias("fields"))


def lookup_without_roster(spark: SparkSession, records: DataFrame, output: str | None = None) -> DataFrame:
    """Enrichment against an empty roster: succeeds with an empty output folder."""
    output = output or fresh_folder(spark, "lookup-no-roster")
    entries = spark.createDataFrame([], "key string, name string, file_path string, line_no bigint")
    return enrich_with_names(spark, records, entries, output)
