"""Streaming job over the status log: each form's latest status, and from it approvals per day.

Logs arrive late and out of order, and none is discarded for lateness, so there is no
watermark: the state holds one row per form (use the RocksDB state store at scale). The
streaming aggregation emits, per micro-batch, the forms whose latest log changed; a
``foreachBatch`` sink upserts them. Forms are counted per day when the result is read, so a form
whose latest log moves to another day is never counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from lumbung.functions import flag_equals
from lumbung.streaming.sink import read_upserts, write_batch

FORM_STATUS_SCHEMA = StructType(
    [
        StructField("frs_id", LongType()),
        StructField("status", StringType()),
        StructField("tanggal", TimestampNTZType()),
        StructField("is_disetujui", IntegerType()),
    ]
)


def latest_status_updates(logs: DataFrame) -> DataFrame:
    """Per form, the latest log so far: greatest time (NULL latest), then greatest status."""
    best = F.max(
        F.struct(
            F.col("tanggal").isNull().alias("undated"),
            F.col("tanggal").alias("tanggal"),
            F.col("status").isNotNull().alias("has_status"),
            F.col("status").alias("status"),
        )
    )
    per_form = logs.groupBy("frs_id").agg(best.alias("__best"))
    return per_form.select(
        "frs_id",
        F.col("__best.status").alias("status"),
        F.col("__best.tanggal").alias("tanggal"),
        flag_equals(F.col("__best.status"), "DISETUJUI").alias("is_disetujui"),
    )


def start_form_status(
    logs: DataFrame, output: str, checkpoint_location: str, available_now: bool = True
) -> StreamingQuery:
    """Start the streaming job upserting form statuses under ``output``."""
    writer = (
        latest_status_updates(logs)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_location)
        .foreachBatch(lambda batch, batch_id: write_batch(batch, batch_id, output))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_form_status(spark: SparkSession, output: str) -> DataFrame:
    """Current latest status per form, as written so far."""
    return read_upserts(spark, output, FORM_STATUS_SCHEMA, ["frs_id"])


def read_daily_approvals(spark: SparkSession, output: str) -> DataFrame:
    """Forms whose latest log falls on each day, and how many are approved."""
    return read_form_status(spark, output).groupBy(F.to_date("tanggal").alias("tanggal")).agg(
        F.count("*").alias("forms"), F.sum("is_disetujui").alias("approved")
    )
