"""Row choice and surrogate keys.

``pick_row`` keeps one whole row per group through an aggregate rather than a window, so each
task pre-aggregates its rows before the shuffle and a group holding a large share of the table
is reduced map-side instead of being sorted in one task.

``assign_surrogate_keys`` numbers rows 1, 2, ... in a total order without a single-task sort: a
range-partitioned sort whose rows are saved with their positions, then per-partition offsets.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, takewhile

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumbung.functions._cols import as_col
from lumbung.operators.lookups import join_null_safe, tasks_by_rows
from lumbung.sources.shared import saved

# An order key is a column and whether NULL ranks above every value.
OrderKey = tuple[object, bool]


def nulls_last(*cols) -> list[OrderKey]:
    """Ascending order keys with NULL after every value."""
    return [(c, True) for c in cols]


def _rank_struct(order: Sequence[OrderKey], payload: Sequence[str]) -> Column:
    fields = []
    for i, (col, null_greatest) in enumerate(order):
        c = as_col(col)
        fields.append((c.isNull() if null_greatest else c.isNotNull()).alias(f"__o{i}n"))
        fields.append(c.alias(f"__o{i}v"))
    fields.extend(F.col(name).alias(name) for name in payload)
    return F.struct(*fields)


def pick_row(
    df: DataFrame, keys: Sequence[str], order: Sequence[OrderKey], take: str = "min"
) -> DataFrame:
    """Keep the row with the smallest (``take="min"``) or greatest order per group of ``keys``.

    NULL keys form groups of their own. Rows tied on the order are compared on their remaining
    columns, so the choice is deterministic and only identical rows are interchangeable.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    agg = F.min if take == "min" else F.max
    picked = df.groupBy(*keys).agg(agg(_rank_struct(order, payload)).alias("__pick"))
    return picked.select(
        *[F.col(c) if c in keys else F.col(f"__pick.{c}").alias(c) for c in df.columns]
    )


def _sort_columns(order: Sequence[OrderKey]) -> list[Column]:
    return [
        as_col(c).asc_nulls_last() if null_greatest else as_col(c).asc_nulls_first()
        for c, null_greatest in order
    ]


def assign_surrogate_keys(
    df: DataFrame, key: str, order: Sequence[OrderKey], start_after=0
) -> DataFrame:
    """Prepend ``key`` = start_after + 1, 2, ... following ``order`` ascending.

    Rows equal in every order column get adjacent keys in an arbitrary order; they are sorted by
    one task. A row's place depends on its values alone, so a task that runs again gives the same
    rows. ``start_after`` may be an int or a one-value Column computed by Spark. The sorted rows and
    their positions are saved as Parquet in the session's shared folder, which fixes the keys,
    shows the planner the table's size and lets later reads leave columns out.
    """
    return _number_sorted(df.orderBy(*_sort_columns(order)), key, start_after)


def unseen_in_order(df: DataFrame, seen: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose ``by`` columns equal no row of ``seen``, sorted by ``order``, NULL last.

    NULL matches NULL. Both tables are dealt once, into ranges of the first columns of ``order``
    that are also in ``by``: equal ``by`` columns then meet in one task, where the rows that are left
    are already in their place. ``order`` must begin with a column of ``by``. Ranges of large tables
    hold a bounded number of rows, so that a task sorts them in memory; both tables are counted for that.
    """
    shared = list(takewhile(lambda column: column in by, order))
    if not shared:
        raise ValueError(f"the order {list(order)} begins with none of {list(by)}")
    both = df.withColumn("__seen", F.lit(False)).unionByName(
        seen.select(*by).withColumn("__seen", F.lit(True)), allowMissingColumns=True
    )
    tasks = tasks_by_rows(both)
    dealt = both.repartitionByRange(*([] if tasks is None else [tasks]), *_sort_columns(nulls_last(*shared)))
    unseen = dealt.withColumn("__seen", F.max("__seen").over(Window.partitionBy(*shared, *[c for c in by if c not in shared])))
    return unseen.where("not __seen").select(*df.columns).sortWithinPartitions(*_sort_columns(nulls_last(*order)))


def assign_keys_to_unseen(
    df: DataFrame, seen: DataFrame, by: Sequence[str], key: str, order: Sequence[str], start_after=0
) -> DataFrame:
    """Number the rows of `unseen_in_order` as `assign_surrogate_keys` does."""
    return _number_sorted(unseen_in_order(df, seen, by, order), key, start_after)


def assign_keys_in_stretches(
    df: DataFrame, key: str, dealt: Sequence[str], stretch: Sequence[str], order: Sequence[str], start_after=0
) -> DataFrame:
    """Number rows as `assign_surrogate_keys` does in the order of ``stretch``, then ``order``, NULL last.

    Rows that are equal in ``stretch`` are numbered among themselves, and the rows of all stretches
    before are added. The table is thus not sorted as a whole: if it is already dealt by the columns
    ``dealt``, which must be equal within a stretch, its rows are not shuffled again.
    """
    window = Window.partitionBy(*dict.fromkeys([*dealt, *stretch])).orderBy(*_sort_columns(nulls_last(*order)))
    kept = [c for c in df.columns if c not in dealt or c in stretch]
    placed = saved(df.withColumn("__place", F.row_number().over(window)).select(*kept, "__place"), key)
    sizes = placed.groupBy(*stretch).agg(F.count(F.lit(1)).alias("__rows"))
    numbered = join_null_safe(placed, _rows_before(sizes, stretch), stretch)
    base = start_after if isinstance(start_after, Column) else F.lit(int(start_after))
    return numbered.select((base.cast("long") + F.col("__before") + F.col("__place")).alias(key), *kept)


def _rows_before(sizes: DataFrame, stretch: Sequence[str]) -> DataFrame:
    """The columns ``stretch`` of ``sizes`` and, as __before, the sum of __rows over all smaller ones."""
    in_order = _sort_columns(nulls_last(*stretch))
    located = saved(sizes.orderBy(*in_order).withColumn("__part", F.spark_partition_id()), "stretches")
    # One sum per partition reaches the driver: bounded by the partition count, not the data.
    sums = dict(located.groupBy("__part").agg(F.sum("__rows")).collect())
    offsets = [0, *accumulate(sums.get(p, 0) for p in range(max(sums, default=-1) + 1))]
    offset = F.element_at(F.lit(offsets).cast("array<bigint>"), F.col("__part") + 1)
    earlier = Window.partitionBy("__part").orderBy(*in_order).rowsBetween(Window.unboundedPreceding, -1)
    return located.select(*stretch, (offset + F.coalesce(F.sum("__rows").over(earlier), F.lit(0))).alias("__before"))


def _number_sorted(df: DataFrame, key: str, start_after) -> DataFrame:
    part, place = "__part", "__place"
    in_part = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    located = saved(df.select(F.spark_partition_id().alias(part), in_part.alias(place), *df.columns), key)
    # One count per partition reaches the driver: bounded by the partition count, not the data.
    counts = dict(located.groupBy(part).agg(F.count(F.lit(1))).collect())
    offsets, running = [], 0
    for p in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(p, 0)
    base = start_after if isinstance(start_after, Column) else F.lit(int(start_after))
    offset = F.element_at(F.lit(offsets or [0]).cast("array<bigint>"), F.col(part) + 1)
    return located.select(
        (base.cast("long") + offset + F.col(place) + F.lit(1)).alias(key), *df.columns
    )


def assign_small_keys(
    df: DataFrame, key: str, order: Sequence[OrderKey], start_after: int = 0
) -> DataFrame:
    """Consecutive keys for a table with a proven small size bound (calendar, status labels).

    Runs one window task; only for tables bounded independently of the data volume.
    """
    w = Window.orderBy(*_sort_columns(order))
    return df.select(
        (F.lit(int(start_after)) + F.row_number().over(w)).cast("long").alias(key), *df.columns
    )


def max_key(df: DataFrame, column: str) -> int:
    """Highest surrogate key, 0 for an empty table (a single scalar reaches the driver)."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0
