import datetime as dt
import tempfile

from pyspark.sql import functions as F

import lumbung.operators.lookups as lookups
from lumbung.plans.facts import latest_log_per_form
from lumbung.plans.reports import section_daily_actions
from lumbung.sources.schemas import SOURCE_SCHEMAS
from lumbung.streaming.form_status import read_daily_approvals, read_form_status, start_form_status
from lumbung.streaming.section_actions import read_section_action_counts, start_section_action_counts
from lumbung.streaming.sink import read_upserts, write_batch
from tests.conftest import assert_same_rows


def _ts(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


# Made-up log rows: a late approval arrives after a rejection, an undated entry, and a tie.
EARLY = [(1, "diajukan", _ts(1)), (1, "ditolak", _ts(3)), (2, "diajukan", _ts(2)), (3, "Disetujui ", _ts(4))]
LATE = [(1, "disetujui", _ts(5)), (2, None, None), (3, "DISETUJUI", _ts(4)), (1, "revisi", _ts(2))]


def _land(spark, rows, folder, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_form_status_stream_equals_the_batch_answer_across_a_restart(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = SOURCE_SCHEMAS["log_frs"]
    landing, out, state = f"{work}/in", f"{work}/out", f"{work}/state"
    _land(spark, EARLY, landing, schema)
    start_form_status(_stream(spark, landing, schema), out, state).awaitTermination()
    _land(spark, LATE[:2], landing, schema)
    _land(spark, LATE[2:], landing, schema)
    start_form_status(_stream(spark, landing, schema), out, state).awaitTermination()
    everything = spark.createDataFrame(EARLY + LATE, schema)
    expected = latest_log_per_form(everything).withColumn(
        "is_disetujui", F.when(F.upper("status") == "DISETUJUI", 1).otherwise(0)
    )
    assert_same_rows(read_form_status(spark, out).collect(), expected.collect())
    daily = expected.groupBy(F.to_date("tanggal").alias("tanggal")).agg(
        F.count(F.lit(1)).alias("forms"), F.sum("is_disetujui").cast("bigint").alias("approved")
    )
    assert_same_rows(read_daily_approvals(spark, out).collect(), daily.collect())


def test_section_counts_stream_counts_very_late_rows(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = SOURCE_SCHEMAS["detail_frs"]
    first = [(1, 7, "ADD", dt.date(2024, 1, 1)), (2, 7, "add ", dt.date(2024, 1, 1)), (3, None, "DROP", None)]
    second = [(4, 7, " Drop", dt.date(2024, 1, 1)), (5, 7, "ADD", dt.date(2022, 1, 1)), (6, None, None, None)]
    landing, out, state = f"{work}/in", f"{work}/out", f"{work}/state"
    _land(spark, first, landing, schema)
    start_section_action_counts(_stream(spark, landing, schema), out, state).awaitTermination()
    _land(spark, second[:1], landing, schema)
    _land(spark, second[1:], landing, schema)
    start_section_action_counts(_stream(spark, landing, schema), out, state).awaitTermination()
    expected = section_daily_actions(spark.createDataFrame(first + second, schema))
    assert_same_rows(read_section_action_counts(spark, out).collect(), expected.collect())


def test_streamed_totals_are_dealt_by_rows_when_read(spark, tmp_path, monkeypatch, capsys):
    folder, schema = str(tmp_path / "output"), spark.createDataFrame([], "id long, n long").schema
    write_batch(spark.range(900).selectExpr("id", "1 n"), 0, folder)
    write_batch(spark.range(300).selectExpr("id * 5 id", "2 n"), 1, folder)
    small = read_upserts(spark, folder, schema, ["id"]).collect()
    monkeypatch.setattr(lookups, "TASK_ROWS", 50)
    large = read_upserts(spark, folder, schema, ["id"])
    large.explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
    assert_same_rows(large.collect(), small)
    assert {r.n for r in small if r.id % 5 == 0} == {2}
