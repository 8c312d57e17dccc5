"""Corpus jobs over the tables of a folder: ``(spark, tables_dir) -> DataFrame``.

Each job applies one operator of this package to a whole table and returns its
result, with long values such as token ids reduced to lengths and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.llm import decontamination, fingerprints, language, near_duplicates, packing, quality, repeats, secrets, token_files, toxicity, url_filter, warc
from linecraft.llm.labelled import fold
from linecraft.operators.joins import materialize
from linecraft.session import fresh_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """Path of a stored tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as a token file and list what it holds.

    Per document: ``doc_id, start, n_tokens, ids_crc32``, read back from the file.
    """
    path = fresh_folder(spark, "token-file")
    token_files.write_token_file(_table(spark, tables_dir, "documents"), path, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_file(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens; one row per piece.

    Columns: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.
    """
    docs = _table(spark, tables_dir, "documents")
    pieces = packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets are at least 85% alike.

    Per document: ``doc_id, n_shingles, component_id, kept``.
    """
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), percent=85, shingle=3)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark documents that hold runs of ten words of a benchmark item, or a whole shorter item.

    Per document: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``.
    """
    found = decontamination.benchmark_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    covered = F.aggregate(
        F.sequence(F.lit(0), F.size("hits") - 2, F.lit(2)),
        F.lit(0).cast("bigint"),
        lambda n, i: n + F.get("hits", i + 1) - F.get("hits", i),
    )
    n_hit = F.when(F.size("hits") > 0, covered).otherwise(F.lit(0))
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity, with a fifth of the labels held out.

    Per document: ``doc_id, held_out, score, predicted`` (1 from 0.5 on).
    """
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    lexicon = toxicity.fit(docs, labels.where(fold(5) != 0))
    return toxicity.score(docs.select("doc_id", "text"), lexicon).select(
        "doc_id",
        (fold(5) == 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for quality, with a quarter of the labels held out.

    Per document: ``doc_id, held_out, score, predicted`` (1 from 0.7 on).
    """
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = quality.fit(docs, labels.where(fold(4) != 2))
    return quality.score(docs.select("doc_id", "text"), model).select(
        "doc_id",
        (fold(4) == 2).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.7).cast("int").alias("predicted"),
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find secrets in every document.

    Per document: ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``. The
    digest covers the spans found by pattern, ``spans`` lists all as
    ``kind:start:end``.
    """
    found = secrets.secret_spans(_table(spark, tables_dir, "documents"))

    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    by_pattern = F.filter("spans", lambda s: s["kind"] != "novel")
    return found.select("doc_id", *map(count, secrets.KINDS[:3]), F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and a version of it whose second half was replaced.

    Per document: ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``.
    """
    return fingerprints.compare_with_edits(_table(spark, tables_dir, "documents"))


def derived_web_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write metadata and plain-text records of all stored pages as WARC files, and list them.

    Per record: ``page_id, type, record_id, refers_to, target_uri,
    source_digest, digest, length``.
    """
    records = materialize(warc.derive(warc.responses(_table(spark, tables_dir, "pages")), created="2026-01-01T00:00:00Z"), "web-records")
    warc.write_warc(records, fresh_folder(spark, "warc"))
    return records.select(
        F.col("source_id").alias("page_id"), "type", "record_id", "refers_to", "target_uri", "source_digest", "digest", "length"
    )


#: Rules of the page filter: verdict, host, path.
PAGE_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by rules and by its aliases: ``page_id, host, path, rule, verdict``."""
    return url_filter.judge_pages(_table(spark, tables_dir, "pages"), PAGE_RULES)


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document, with a fifth of the known languages held out.

    Per document: ``doc_id, held_out, lang_pred, score``.
    """
    docs = _table(spark, tables_dir, "documents")
    model = language.fit(docs.where(fold(5) != 0))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )


def _longest_for_its_period(one: Column, other: Column) -> Column:
    """Order of runs: most periods first, then the earliest, then the shortest period."""
    periods = other["length"] * one["period"] - one["length"] * other["period"]
    steps = [periods, one["start"] - other["start"], one["period"] - other["period"]]
    return F.coalesce(*[F.nullif(F.signum(step.cast("double")).cast("int"), F.lit(0)) for step in steps], F.lit(0))


def repeat_summary(docs: DataFrame) -> DataFrame:
    """What repeats in each row of ``docs`` (``doc_id``, ``text``), with digests of all runs and of the text without them.

    ``doc_id, n_runs, start, length, period, exponent_milli, runs_sha256,
    collapsed_sha256``; the run is the one with most periods, null if there is none.
    """
    found = repeats.periodic_runs(docs)
    best = F.get(F.array_sort("runs", _longest_for_its_period), 0)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.call_function("div", F.lit(1000) * F.col("best.length"), F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
