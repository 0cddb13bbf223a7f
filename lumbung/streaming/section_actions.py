"""Streaming running totals of adds and drops per section and day.

No watermark: rows over a year late still count, so the state keeps one row per (section, day),
a set bounded by sections times calendar days. Each micro-batch pre-aggregates its rows before
the state update, so the one section holding a large share of all rows costs one state update
per task and batch. Changed totals are upserted by ``foreachBatch``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from lumbung.plans.reports import section_daily_actions
from lumbung.streaming.sink import read_upserts, write_batch

SECTION_DAY_SCHEMA = StructType(
    [
        StructField("kelas_id", LongType()),
        StructField("tanggal", DateType()),
        StructField("adds", LongType()),
        StructField("drops", LongType()),
        StructField("action_rows", LongType()),
    ]
)


def start_section_action_counts(
    actions: DataFrame, output: str, checkpoint_location: str, available_now: bool = True
) -> StreamingQuery:
    """Start the streaming job upserting totals under ``output``."""
    writer = (
        section_daily_actions(actions)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_location)
        .foreachBatch(lambda batch, batch_id: write_batch(batch, batch_id, output))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_section_action_counts(spark: SparkSession, output: str) -> DataFrame:
    return read_upserts(spark, output, SECTION_DAY_SCHEMA, ["kelas_id", "tanggal"])
