"""Joins used by the loads: key lookups, null-safe anti joins, existence flags, rows per task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows that one task of a large join or grouping gets.
TASK_ROWS = 500_000


def dealt_by(df: DataFrame, *keys: str, sized_by: DataFrame | None = None) -> DataFrame:
    """``df`` dealt by ``keys`` over so many tasks that each gets about `TASK_ROWS` rows.

    The planner sizes tasks by compressed bytes. Narrow rows compress so well that a task then gets
    millions of them, and sorts and groups them in memory. ``sized_by`` is a table with about as many
    rows that is cheaper to count, such as the one ``df`` is made of. Tables of fewer tasks than the
    session runs at once are left to the planner.
    """
    tasks = tasks_by_rows(df if sized_by is None else sized_by)
    return df if tasks is None else df.repartition(tasks, *keys)


def tasks_by_rows(df: DataFrame) -> int | None:
    """Tasks of about `TASK_ROWS` rows each for a table like ``df``; None leaves a small one to the planner."""
    spark = df.sparkSession
    tasks = math.ceil(df.count() / TASK_ROWS)
    if tasks <= spark.sparkContext.defaultParallelism:
        return None
    return max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on every key with NULL matching NULL, planned as an equi-join.

    The right side's keys are renamed first, so both sides may derive from the same table; the
    result keeps the left side's key columns only.
    """
    renamed = right.select(
        *[F.col(k).alias(f"__r_{k}") if k in keys else F.col(k) for k in right.columns]
    )
    cond = None
    for k in keys:
        part = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = part if cond is None else cond & part
    joined = left.join(renamed, cond, how)
    if how in ("left_anti", "left_semi", "anti", "semi"):
        return joined
    return joined.drop(*[f"__r_{k}" for k in keys])


def anti_join_null_safe(df: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key tuple equals no tuple of ``existing``, NULL matching NULL."""
    return join_null_safe(df, existing.select(*keys).distinct(), keys, "left_anti")


def semi_join_null_safe(df: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key tuple is among ``wanted``, NULL matching NULL."""
    return join_null_safe(df, wanted.select(*keys).distinct(), keys, "left_semi")


def anti_join_ignore_case(df: DataFrame, existing: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` equals no value of ``existing`` ignoring case; NULL never matches."""
    loaded = existing.select(F.lower(F.col(column)).alias("__loaded")).distinct()
    return df.join(loaded, F.lower(F.col(column)) == F.col("__loaded"), "left_anti")


def lookup_calendar(df: DataFrame, calendar: DataFrame, date_col, key_name: str) -> DataFrame:
    """Add the calendar key of a date column (a miss gives NULL).

    The calendar holds at most one row per day of a bounded range, so it is broadcast.
    """
    cal = calendar.select(F.col("tanggal").alias("__cal_day"), F.col("waktu_id").alias(key_name))
    day = F.to_date(F.col(date_col)) if isinstance(date_col, str) else F.to_date(date_col)
    return df.join(F.broadcast(cal), day == F.col("__cal_day"), "left").drop("__cal_day")


def count_matches(other: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Rows per key of ``other``: the pre-aggregated right side of an existence flag."""
    return other.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def repeat_per_match(df: DataFrame, count_col: str, flag_col: str) -> DataFrame:
    """One row per match (a flag of 1) or a single row with flag 0 when there is none.

    Reproduces a left join against the un-aggregated side without shuffling its repeats.
    """
    copies = F.coalesce(F.col(count_col), F.lit(1))
    repeated = df.withColumn("__copy", F.explode(F.sequence(F.lit(1), copies.cast("int"))))
    return repeated.withColumn(
        flag_col, F.when(F.col(count_col).isNotNull(), F.lit(1)).otherwise(F.lit(0))
    ).drop("__copy", count_col)


def lookup_spread(df: DataFrame, table: DataFrame, key, table_key, salts: int = 64) -> DataFrame:
    """Left join of ``df`` to a short table of labels, however many rows share a label.

    The table is repeated ``salts`` times and the rows of a label are dealt over the copies by a
    hash of their values, so a join by shuffle spreads them over as many tasks. Where the planner
    measures the table as small enough to broadcast, nothing is shuffled.
    """
    salted = table.withColumn("__copy", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    salt = F.pmod(F.xxhash64(*df.columns), F.lit(salts)).cast("int")
    return df.join(salted, (key == table_key) & (salt == F.col("__copy")), "left").drop("__copy")
