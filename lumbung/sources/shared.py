"""Intermediate tables and single files in folders that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lumbung.session import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below the session's checkpoint folder that no other run uses."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    The result has no lineage before the written files, so a lost executor costs only its own
    tasks, and the planner sees the table's real size.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_single_csv(df: DataFrame, path: str) -> bool:
    """Write ``df`` with a header to the one file ``path``, or nothing if it has no rows.

    For reports that people open: one task writes the file. It is written under a name of its own
    first and then renamed, so ``path`` is never half-written; an older file there is an error.
    """
    if df.isEmpty():
        return False
    spark = df.sparkSession
    hadoop = spark._jvm.org.apache.hadoop.fs
    target = hadoop.Path(path)
    files = target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if files.exists(target):
        raise FileExistsError(path)
    parts = hadoop.Path(f"{path}-{uuid.uuid4().hex}")
    df.repartition(1).write.option("header", True).csv(parts.toString())
    [written] = files.globStatus(hadoop.Path(parts, "part-*"))
    if not files.rename(written.getPath(), target):
        raise OSError(f"could not rename the written file to {path}")
    files.delete(parts, True)
    return True
