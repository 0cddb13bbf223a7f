import datetime as dt

from pyspark.sql import functions as F

from lumbung.functions import (
    CALENDAR_RANGE,
    NANOSECOND_RANGE,
    calendar_attributes,
    elapsed_days,
    elapsed_days_exact,
    null_outside,
    on_day_after,
    within,
)


def test_calendar_attributes_examples(spark):
    df = spark.createDataFrame([(dt.date(2024, 6, 30),), (dt.date(2024, 7, 1),)], "d date")
    rows = df.select(*[v.alias(k) for k, v in calendar_attributes("d").items()]).collect()
    assert [tuple(r) for r in rows] == [("Sunday", "June", 2024, "Genap"), ("Monday", "July", 2024, "Ganjil")]


def test_supported_ranges(spark):
    days = [dt.date(1899, 12, 31), dt.date(1900, 1, 1), dt.date(2262, 4, 11), dt.date(2262, 4, 12), None]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    kept = [r[0] for r in df.where(within("d", *CALENDAR_RANGE)).collect()]
    assert kept == [dt.date(1900, 1, 1), dt.date(2262, 4, 11)]
    lenient = [r[0] for r in df.select(null_outside("d", NANOSECOND_RANGE)).collect()]
    assert lenient == [dt.date(1899, 12, 31), dt.date(1900, 1, 1), dt.date(2262, 4, 11), None, None]


def test_elapsed_days_floor_and_sign(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 1, 10), dt.datetime(2024, 3, 1, 9), dt.date(2024, 3, 5), dt.date(2024, 3, 1))],
        "a timestamp_ntz, b timestamp_ntz, c date, d date",
    )
    row = df.select(elapsed_days_exact("a", "b"), elapsed_days("c", "d")).first()
    assert tuple(row) == (-1, -4)


def test_on_day_after_keeps_the_column_bare(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2022, 1, 1, 23, 59),), (dt.datetime(2022, 1, 2, 0, 0),), (None,)], "t timestamp_ntz"
    )
    assert df.where(on_day_after("t", dt.date(2022, 1, 1))).count() == 1
    assert df.where(on_day_after("t", None)).count() == 3
    assert df.where(on_day_after(F.col("t"), dt.date(2021, 12, 31))).count() == 2
