"""Fair scores: how strong each student is, apart from how easy their subjects are.

A score is taken as ``m + s + e``: a common level, the student's strength and
the subject's ease. The three are chosen so that the squared errors of all
results plus the squares of all ``s`` and ``e`` are least, so a student or subject
with few results stays close to the common level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.operators import join_names, materialize
from linecraft.plans.results import delivered_once, typed_results
from linecraft.sources import RECORDS, read_table

#: Squared error left when the search ends, as a share of that at its start.
PRECISION = 1e-18


def _tallies(results: DataFrame) -> DataFrame:
    """One row per student and subject: ``n`` results, their ``total``, and the student's ``weight``, 1 / (1 + results)."""
    tallies = results.groupBy("student_number", "subject").agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").cast("double").alias("total")
    )
    weight = 1 / (1 + F.sum("n").over(Window.partitionBy("student_number")))
    return materialize(tallies.withColumn("weight", weight), "score-tallies")


def _through_students(tallies: DataFrame, value: str) -> DataFrame:
    """``(subject, shared)``: what the students of a subject make of ``value`` in all their subjects."""
    own = F.sum(value).over(Window.partitionBy("student_number"))
    shared = tallies.select("subject", (F.col("n") * F.col("weight") * own).alias("shared"))
    return shared.groupBy("subject").agg(F.sum("shared").alias("shared"))


def fair_scores(results: DataFrame) -> DataFrame:
    """``(kind, name, n_results, fair_score)`` per student (``m + s``) and subject (``m + e``).

    ``results`` has ``student_number, subject, score``, none of them NULL. Given the ease of all
    subjects, the best strengths follow directly, so only the ease is searched
    for, by conjugate gradients. Each step passes once over the tallies, of which a
    student has at most one per subject; only sums over all subjects reach the driver.
    """
    tallies = _tallies(results)
    sums = tallies.groupBy("subject").agg(
        (F.sum("n") + 1).alias("size"),
        F.sum(F.col("n") * F.col("weight")).alias("pull"),
        F.sum("total").alias("total"),
        F.sum(F.col("total") * F.col("weight")).alias("weighted"),
    )
    subjects = materialize(sums.join(_through_students(tallies, "total"), "subject"), "subjects")
    pull, weighted = subjects.agg(F.sum("pull"), F.sum("weighted")).first()
    if pull is None:  # no results
        pull, weighted = 1.0, 0.0
    error = F.col("total") - F.col("shared") - weighted / pull * F.col("pull")
    subjects = subjects.select("subject", "size", "pull", F.lit(0.0).alias("ease"), error.alias("error"))
    subjects = materialize(subjects.withColumn("step", F.col("error") / F.col("size")), "subjects")
    squares = F.sum(F.col("error") * F.col("error") / F.col("size"))
    left = start = subjects.agg(squares).first()[0] or 0.0
    while left > PRECISION * start:
        stepped = join_names(tallies, subjects.select("subject", "step"), "subject")
        shared = _through_students(stepped.withColumn("step", F.col("n") * F.col("step")), "step")
        subjects = materialize(subjects.join(shared, "subject"), "subjects")
        change = F.col("size") * F.col("step") - F.col("shared")
        pulled, bend = subjects.agg(F.sum(F.col("step") * F.col("pull")), F.sum(F.col("step") * change)).first()
        length = left / (bend - pulled * pulled / pull)
        subjects = subjects.select(
            "subject", "size", "pull", "step",
            (F.col("ease") + length * F.col("step")).alias("ease"),
            (F.col("error") - length * (change - pulled / pull * F.col("pull"))).alias("error"),
        )
        before, left = left, subjects.agg(squares).first()[0]
        subjects = subjects.withColumn("step", F.col("error") / F.col("size") + left / before * F.col("step"))
    subjects = materialize(subjects, "subjects")
    level = (weighted - (subjects.agg(F.sum(F.col("ease") * F.col("pull"))).first()[0] or 0.0)) / pull
    eased = join_names(tallies, subjects.select("subject", "ease"), "subject")
    students = eased.groupBy("student_number").agg(
        F.sum("n").alias("n_results"), F.sum(F.col("total") - F.col("n") * F.col("ease")).alias("_rest")
    )
    strength = (F.col("_rest") + level) / (F.col("n_results") + 1)
    return students.select(
        F.lit("student").alias("kind"), F.col("student_number").alias("name"), "n_results", strength.alias("fair_score")
    ).unionByName(
        subjects.select(
            F.lit("subject").alias("kind"),
            F.col("subject").alias("name"),
            (F.col("size") - 1).alias("n_results"),
            (F.col("ease") + level).alias("fair_score"),
        )
    )


def fair_exam_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare students who sat different subjects, by all results with a score from 0 to 100."""
    lines = read_table(spark, tables_dir, RECORDS, ["file_path", "line_no", "line"])
    return fair_scores(typed_results(delivered_once(lines)).where("score BETWEEN 0 AND 100"))
