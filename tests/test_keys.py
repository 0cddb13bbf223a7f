from pyspark.sql import Window
from pyspark.sql import functions as F

import lumbung.operators.lookups as lookups
from lumbung.operators.keys import (
    assign_keys_in_stretches,
    assign_keys_to_unseen,
    assign_surrogate_keys,
    nulls_last,
    pick_row,
    unseen_in_order,
)
from lumbung.operators.lookups import anti_join_null_safe


def _rows():
    # Made-up rows: repeated rows, NULLs in every column, and one heavily repeated value.
    rows = [(i % 7, None if i % 5 == 0 else f"s{i % 3}", i % 2) for i in range(60)]
    rows += [(3, "hot", 1)] * 40 + [(None, None, None)] * 3
    return rows


def test_keys_are_consecutive_and_follow_the_order(spark):
    df = spark.createDataFrame(_rows(), "a int, b string, c int")
    keyed = assign_surrogate_keys(df, "k", nulls_last("a", "b", "c")).collect()
    keys = sorted(r["k"] for r in keyed)
    assert keys == list(range(1, len(_rows()) + 1))
    ordered = [tuple(r)[1:] for r in sorted(keyed, key=lambda r: r["k"])]

    def sort_key(t):
        return tuple((v is None, v) for v in t)

    assert ordered == sorted(ordered, key=sort_key)


def test_keys_do_not_depend_on_partitioning(spark):
    base = spark.createDataFrame(_rows(), "a int, b string, c int")
    results = []
    for parts in (1, 3, 11):
        keyed = assign_surrogate_keys(base.repartition(parts), "k", nulls_last("a", "b", "c"), start_after=100)
        results.append(sorted(tuple(r) for r in keyed.collect()))
    assert results[0] == results[1] == results[2]
    assert results[0][0][0] == 101


def test_keys_match_a_global_row_number(spark):
    df = spark.createDataFrame(_rows(), "a int, b string, c int")
    mine = assign_surrogate_keys(df, "k", nulls_last("a", "b", "c"))
    w = Window.orderBy(F.col("a").asc_nulls_last(), F.col("b").asc_nulls_last(), F.col("c").asc_nulls_last())
    brute = df.select(F.row_number().over(w).cast("long").alias("k"), "*")
    assert sorted(tuple(r) for r in mine.collect()) == sorted(tuple(r) for r in brute.collect())


def test_unseen_rows_are_found_and_sorted_in_one_shuffle(spark, capsys):
    df = spark.createDataFrame(_rows(), "a int, b string, c int")
    seen = df.where("a = 3 or a is null or (a = 1 and b = 's1')").select("b", "a")
    for by in (["a", "b"], ["c", "a"]):
        known = seen if "b" in by else df.where("a < 2").select("a", "c")
        mine = assign_keys_to_unseen(df, known, by, "k", ["a", "b", "c"], start_after=7)
        plain = assign_surrogate_keys(anti_join_null_safe(df, known, by), "k", nulls_last("a", "b", "c"), start_after=7)
        assert 0 < mine.count() < df.count()
        assert sorted(map(tuple, mine.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
        unseen_in_order(df, known, by, ["a", "b", "c"]).explain()
        assert capsys.readouterr().out.count("Exchange ") == 1


def test_ranges_of_large_tables_hold_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(lookups, "TASK_ROWS", 1_000)
    rows = unseen_in_order(spark.range(40_000), spark.range(0), ["id"], ["id"])
    per_task = rows.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in per_task) == 40_000 and max(r["count"] for r in per_task) < 3_000


def test_keys_in_stretches_follow_the_whole_order(spark):
    df = spark.createDataFrame(_rows(), "a int, b string, c int").withColumn("half", F.floor(F.col("a") / 2))
    mine = assign_keys_in_stretches(df.repartition(5, "half"), "k", ["half"], ["half", "a"], ["b", "c"], start_after=9)
    plain = assign_surrogate_keys(df, "k", nulls_last("half", "a", "b", "c"), start_after=9)
    assert sorted(map(tuple, mine.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)


def test_pick_row_matches_a_window_choice(spark):
    df = spark.createDataFrame(_rows(), "a int, b string, c int")
    picked = pick_row(df, ["a"], nulls_last("b", "c"))
    w = Window.partitionBy("a").orderBy(F.col("b").asc_nulls_last(), F.col("c").asc_nulls_last())
    brute = df.withColumn("rn", F.row_number().over(w)).where("rn = 1").drop("rn")
    assert sorted(map(tuple, picked.collect()), key=str) == sorted(map(tuple, brute.collect()), key=str)


def test_pick_row_latest_with_null_time_ranking_latest(spark):
    rows = [(1, "a", 5), (1, "b", None), (1, "z", 3), (2, "x", 2), (2, None, 2), (2, "w", 2)]
    df = spark.createDataFrame(rows, "k int, s string, t int")
    picked = pick_row(df, ["k"], [("t", True), ("s", False)], take="max")
    assert sorted(tuple(r) for r in picked.collect()) == [(1, "b", None), (2, "x", 2)]
