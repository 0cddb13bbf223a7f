"""Source rows that the initial fact loads leave out, each with the reason, for correction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumbung.functions import null_outside
from lumbung.operators.lookups import lookup_calendar
from lumbung.plans.facts import latest_log_per_form

TABLES = ("detail_frs", "frs", "pembatalan_frs")


def _with_reason(rows: DataFrame, calendar: DataFrame, found: Column, missing: str, days: list[str]) -> DataFrame:
    """Add ``reason``: ``missing`` unless ``found``, then what is wrong with one of ``days``, or NULL."""
    no_date, no_day = F.lit(False), F.lit(False)
    for day in days:
        rows = lookup_calendar(rows, calendar, day, f"__key_{day}")
        no_date = no_date | null_outside(day).isNull()
        no_day = no_day | F.col(f"__key_{day}").isNull()
    reason = F.when(~found, missing).when(no_date, "no date").when(no_day, "no calendar day")
    return rows.withColumn("reason", reason).drop(*[f"__key_{day}" for day in days])


def unloaded_rows(sources, calendar: DataFrame) -> dict[str, DataFrame]:
    """For each of TABLES its rows that give no fact row, whole, with ``reason``.

    Actions and cancellation requests need a form with an approval day that the calendar has, and
    requests a day of their own; forms need a log whose latest entry has such a day.
    """
    forms = sources["frs"].select(F.col("id").alias("__form"), F.to_date("tanggal_disetujui").alias("__approved"))
    logs = latest_log_per_form(sources["log_frs"]).select(F.col("frs_id").alias("__form"), F.to_date("tanggal").alias("__logged"))
    has_form = F.col("__form").isNotNull()
    out = {}
    for table, other, key, missing, days in (
        ("detail_frs", forms, "frs_id", "no form", ["__approved"]),
        ("frs", logs, "id", "no log", ["__logged"]),
        ("pembatalan_frs", forms, "frs_id", "no form", ["tanggal_pengajuan", "__approved"]),
    ):
        rows = sources[table]
        joined = rows.join(other, F.col(key) == F.col("__form"), "left")
        found = _with_reason(joined, calendar, has_form, missing, days)
        out[table] = found.where("reason is not null").select(*rows.columns, "reason")
    return out


def quarantine_unloaded_rows(sources, calendar: DataFrame, folder: str) -> DataFrame:
    """Write the left-out rows to ``<folder>/<table>`` and count them per form and reason."""
    report = None
    for table, rows in unloaded_rows(sources, calendar).items():
        path = f"{folder.rstrip('/')}/{table}"
        rows.write.parquet(path)
        written = rows.sparkSession.read.schema(rows.schema).parquet(path)
        form = F.col("id" if table == "frs" else "frs_id").alias("frs_id")
        counts = written.groupBy(F.lit(table).alias("table_name"), form, "reason").agg(F.count("*").alias("rows"))
        report = counts if report is None else report.unionByName(counts)
    return report
