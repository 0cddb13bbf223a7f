"""An upsert sink for streaming results: one Parquet folder per micro-batch, newest wins.

``foreachBatch`` writes each micro-batch's changed rows to ``<folder>/batch_id=<n>``,
overwriting that folder, so a batch replayed after a failure replaces its own earlier attempt
instead of adding to it. Reading takes, per key, the row from the highest batch id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from lumbung.operators.keys import pick_row
from lumbung.operators.lookups import dealt_by


def write_batch(df: DataFrame, batch_id: int, folder: str) -> None:
    df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/batch_id={int(batch_id)}")


def read_upserts(spark: SparkSession, folder: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """The current row per key: the one written by the highest batch id.

    Most keys have few rows, so rows are dealt by key before they are compared: a task then sorts a
    bounded number of them, not all that its files hold.
    """
    with_batch = StructType([*schema.fields, StructField("batch_id", LongType())])
    try:
        batches = spark.read.schema(with_batch).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        batches = spark.createDataFrame([], with_batch)  # no batch was written yet
    latest = pick_row(dealt_by(batches, *keys), list(keys), [("batch_id", True)], take="max")
    return latest.select(*schema.names)
