"""Date expressions: supported ranges, calendar attributes and elapsed days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from lumbung.functions._cols import as_col

# Range of days a nanosecond timestamp can hold; dates outside it are treated as missing.
NANOSECOND_RANGE = (dt.date(1677, 9, 22), dt.date(2262, 4, 11))
# Range the incremental calendar refresh accepts, both ends inclusive.
CALENDAR_RANGE = (dt.date(1900, 1, 1), dt.date(2262, 4, 11))
# Open end of a type 2 validity interval.
OPEN_END = dt.date(9999, 12, 31)


def within(col, low: dt.date, high: dt.date) -> Column:
    """True when the date lies in [low, high]; NULL stays NULL."""
    return as_col(col).between(F.lit(low), F.lit(high))


def null_outside(col, bounds: tuple[dt.date, dt.date] = NANOSECOND_RANGE) -> Column:
    """The value when it lies within ``bounds``, else NULL (lenient parsing)."""
    c = as_col(col)
    return F.when(within(c, *bounds), c)


def weekday_name(col) -> Column:
    """Full English weekday name, e.g. Sunday (``dayname`` abbreviates)."""
    return F.date_format(as_col(col), "EEEE")


def month_name(col) -> Column:
    """Full English month name, e.g. June (``monthname`` abbreviates)."""
    return F.date_format(as_col(col), "MMMM")


def academic_semester(col) -> Column:
    """'Genap' for January to June, 'Ganjil' for July to December."""
    return F.when(F.month(as_col(col)) <= 6, F.lit("Genap")).otherwise(F.lit("Ganjil"))


def calendar_attributes(col) -> dict[str, Column]:
    """The attribute columns of a day-grain calendar row."""
    c = as_col(col)
    return {
        "hari": weekday_name(c),
        "bulan": month_name(c),
        "tahun": F.year(c),
        "semester_akademik": academic_semester(c),
    }


def elapsed_days(start, end) -> Column:
    """Whole days from ``start`` to ``end`` (floor of the elapsed time); may be negative."""
    return F.datediff(as_col(end), as_col(start)).cast("bigint")


def elapsed_days_exact(start, end) -> Column:
    """Floor of the elapsed time in days between two timestamps."""
    micros = F.timestamp_diff("MICROSECOND", as_col(start), as_col(end))
    return F.floor(micros / F.lit(86_400_000_000)).cast("bigint")


def on_day_after(col, mark) -> Column:
    """True when a timestamp or date falls on a day strictly after ``mark``.

    Written as ``col >= start of the next day`` so the comparison reaches the Parquet scan.
    A NULL mark keeps every row; a NULL value fails.
    """
    c = as_col(col)
    if mark is None:
        return F.lit(True)
    next_day = dt.datetime.combine(mark + dt.timedelta(days=1), dt.time())
    return c >= F.lit(next_day).cast("timestamp_ntz")
