"""Grade-point averages over earlier semesters, without the pairwise row blow-up.

The warehouse's prior GPA pairs every driving row of a student with every grade of a strictly
earlier semester and averages over all pairs. Pairing the raw rows multiplies a student's rows by
their grades; instead both sides are reduced per (student, semester) first, so the pairing joins
at most one row per semester on each side and weights the grade sums by driving-row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumbung.functions import round_half_even

# Grades are summed as decimals, which keep the digits of a double and add up exactly; the mean is
# then the double nearest to the exact mean, so the half-even rounding does not depend on the order
# of summation. A weighted sum has 38 digits: 28 of the grades' sum, 9 of the weight and a carry.
_GRADE, _WEIGHT = "decimal(18,15)", "decimal(9,0)"


def _grade_sums(grades: DataFrame) -> DataFrame:
    return grades.groupBy(
        F.col("nrp").alias("__g_nrp"), F.col("semester").alias("__g_sem")
    ).agg(
        F.sum(F.col("nilai").cast(_GRADE)).alias("__g_sum"),
        F.count("nilai").alias("__g_n"),
    )


def prior_gpa_per_student(driving: DataFrame, grades: DataFrame, rows: str | None = None) -> DataFrame:
    """(nrp, ipk): mean of non-null grades over all (driving row, earlier grade) pairs.

    ``driving`` has columns nrp and semester and stands for one driving row each, or for as many
    as its column ``rows`` says; a grade counts once for every driving row of the student in a
    later semester. The mean is rounded half-even to
    two places; a student with driving rows but no pair gets 0.0.
    """
    weights = (
        driving.where(F.col("nrp").isNotNull())
        .groupBy("nrp", "semester")
        .agg((F.sum(rows) if rows else F.count(F.lit(1))).alias("__w"))
    )
    sums = _grade_sums(grades)
    paired = weights.join(
        sums, (weights["nrp"] == sums["__g_nrp"]) & (sums["__g_sem"] < weights["semester"]), "left"
    )
    per_student = paired.groupBy("nrp").agg(
        F.sum(F.col("__w").cast(_WEIGHT) * F.col("__g_sum")).alias("__s"),
        F.sum(F.col("__w") * F.col("__g_n")).alias("__n"),
    )
    return per_student.select(
        "nrp",
        F.when(F.col("__n") > 0, round_half_even(_mean("__s", "__n")))
        .otherwise(F.lit(0.0))
        .alias("ipk"),
    )


def _mean(total: str, count: str):
    return (F.col(total) / F.col(count)).cast("double")


def prior_gpa_per_semester(driving: DataFrame, grades: DataFrame) -> DataFrame:
    """(nrp, semester, ipk, grades): mean of the student's non-null grades before each semester.

    Each grade row counts once; ``grades`` is the number of grade rows averaged.
    """
    keys = driving.where(F.col("nrp").isNotNull()).select("nrp", "semester").distinct()
    sums = _grade_sums(grades)
    paired = keys.join(
        sums, (keys["nrp"] == sums["__g_nrp"]) & (sums["__g_sem"] < keys["semester"]), "left"
    )
    per = paired.groupBy("nrp", "semester").agg(
        F.sum("__g_sum").alias("__s"), F.sum("__g_n").alias("__n")
    )
    return per.select(
        "nrp",
        "semester",
        F.when(F.col("__n") > 0, round_half_even(_mean("__s", "__n")))
        .otherwise(F.lit(0.0))
        .alias("ipk"),
        F.coalesce(F.col("__n"), F.lit(0)).cast("bigint").alias("grades"),
    )
