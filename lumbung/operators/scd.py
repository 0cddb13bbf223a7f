"""Set-based dimension maintenance: overwrite or delete rows by key, next state as a new table.

Parquet tables take no UPDATE or DELETE, and a table being read must not be overwritten, so
each operation returns the next state of the target as a DataFrame, to be written elsewhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def update_by_key(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Overwrite ``columns`` of every target row whose keys match an update row.

    A matched row takes the update's values, NULL included (so not ``coalesce``); other rows
    and columns are unchanged. ``updates`` must hold one row per key.
    """
    renamed = updates.select(
        *[F.col(k).alias(f"__u_{k}") for k in keys],
        *[F.col(c).alias(f"__u_{c}") for c in columns],
        F.lit(True).alias("__matched"),
    )
    cond = None
    for k in keys:
        part = F.col(k) == F.col(f"__u_{k}")
        cond = part if cond is None else cond & part
    joined = target.join(renamed, cond, "left")
    matched = F.col("__matched").isNotNull()
    return joined.select(
        *[
            F.when(matched, F.col(f"__u_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
            for c in target.columns
        ]
    )


def delete_by_key(target: DataFrame, doomed: DataFrame, key: str, doomed_key: str | None = None) -> DataFrame:
    """Target rows whose ``key`` equals no value of ``doomed``; NULL keys are never deleted."""
    values = doomed.select(F.col(doomed_key or key).alias("__doomed")).distinct()
    return target.join(values, F.col(key) == F.col("__doomed"), "left_anti")
