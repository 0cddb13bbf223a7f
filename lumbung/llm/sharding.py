"""Shuffle a table into shards of equal row counts, in two passes over buckets that fit memory.

The first pass scatters the records over buckets by a seeded hash of their key; the number of
buckets follows from the bytes of the texts, so a bucket fits a task's memory at any table size.
The second pass shuffles each bucket with a seeded Fisher-Yates shuffle. The buckets laid end to
end are a uniform order of the whole table, which is cut into shards whose row counts differ by
one at most.

Only DataFrame functions are used. Each bucket is one partition and is sorted before it is
shuffled, so a task that runs again after a lost executor gives the same order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARDS = 16
SEED = 20_240_101
BUCKET_BYTES = 32 << 20


def text_bytes(text: str) -> Column:
    """UTF-8 bytes of a text plus one for its end; a null text counts as empty."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shuffled_shards(
    docs: DataFrame,
    shards: int = SHARDS,
    key: Sequence[str] = ("doc_id",),
    text: str = "text",
    seed: int = SEED,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """All rows and columns of ``docs`` with ``shard`` and the gapless ``slot`` in that shard.

    ``key`` names columns that together tell most rows apart; nulls and repeated keys are
    allowed and land in one bucket. Columns called shard or slot are replaced. An empty table
    gives an empty result.
    """
    docs = docs.drop("shard", "slot")
    size = docs.agg(F.sum(text_bytes(text))).first()[0] or 0
    buckets = max(1, -(-size // bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(buckets)).cast("int")

    # One row for each bucket: where the bucket begins in the order of the whole table.
    counts = docs.groupBy(bucket.alias("__bucket")).agg(F.count("*").alias("__n"))
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        "__bucket",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"),
        F.sum("__n").over(Window.partitionBy()).alias("__total"),
    )

    record = F.struct(F.xxhash64(F.lit(seed + 1), *key).alias("__order"), *docs.columns)
    shuffled = (
        docs.select(bucket.alias("__bucket"), record.alias("__row"))
        .repartitionById(buckets, "__bucket")
        .groupBy("__bucket")
        .agg(F.shuffle(F.sort_array(F.collect_list("__row")), seed).alias("__rows"))
    )
    placed = shuffled.join(F.broadcast(starts), "__bucket").select(
        "__start", "__total", F.posexplode("__rows").alias("__at", "__row")
    )
    place = F.col("__start") + F.col("__at")
    # Shard s holds the places from ceil(s * total / shards) on.
    shard = F.expr(f"({shards} * (__start + __at)) div __total")
    first = F.expr(f"(shard * __total + {shards - 1}) div {shards}")
    return (
        placed.withColumn("shard", shard.cast("int"))
        .withColumn("slot", (place - first).cast("long"))
        .select(*[F.col("__row")[c].alias(c) for c in docs.columns], "shard", "slot")
    )


def write_shards(docs: DataFrame, path: str, **options) -> None:
    """Write the shuffled table as one Parquet folder for each shard, in slot order."""
    shuffled_shards(docs, **options).write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard and slot of every document, with the size and checksum of its text."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return shuffled_shards(docs).select(
        "doc_id",
        text_bytes("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
