"""Spark session settings the loads rely on, and the shared folder for materialised state."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every session running the loads should have. Adaptive execution re-plans joins
# from runtime sizes and splits skewed shuffle partitions (one section holds a tenth of all
# actions); ANSI mode makes bad casts fail instead of producing NULL.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Checkpointed rows (the sorted input of key numbering) are written with Kryo, compressed.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.checkpoint.compress": "true",
    # Streaming state (one row per form, or per section and day) lives in RocksDB, off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "lumbung", conf: dict | None = None):
    """A session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and run state.

    It is ``spark.checkpoint.dir`` when the session names one; otherwise a ``checkpoints``
    folder under ``spark.sql.warehouse.dir``, if the session runs on one machine. On a cluster
    that location may be local to each machine, so the setting is required there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured and not sc.master.startswith("local["):
        raise ValueError("Set spark.checkpoint.dir to a folder that all executors share")
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()
