"""Bounded samples of labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumbung.llm.storage import saved

HELD_OUT = 2
SLICES = 64


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents that nothing is learned from."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")), F.lit(4)) == HELD_OUT


def sampled_ids(labelled: DataFrame, label: str, rows: int) -> DataFrame:
    """``__id`` and ``__label`` of at most ``rows`` documents of each label.

    Ids are taken in the order of their hashes, from those that are not held out and have a label.
    Each label's ids are ranked in slices first, so no task sorts all of them.
    """
    order = F.xxhash64(F.lit(11), "__id")
    ids = labelled.select(F.col("doc_id").alias("__id"), F.col(label).alias("__label"))
    ids = ids.where(F.col("__id").isNotNull() & F.col("__label").isNotNull() & ~held_out("__id"))
    for slices in (F.pmod(F.xxhash64("__id"), F.lit(SLICES)), F.lit(0)):
        place = F.row_number().over(Window.partitionBy("__label", slices).orderBy(order, "__id"))
        ids = ids.withColumn("__place", place).where(F.col("__place") <= rows).drop("__place")
    return ids.distinct()


def labelled_sample(docs: DataFrame, labelled: DataFrame, label: str, rows: int, text: str = "text") -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` documents of each label, whole texts.

    ``labelled`` has doc_id and the column ``label``; it may be ``docs`` itself. The ids are chosen
    first and ``docs`` is read once for their texts, which are saved for all later uses.
    """
    ids = saved(sampled_ids(labelled, label, rows), "sample-ids")
    # At most ``rows`` ids for each label.
    texts = docs.select("doc_id", text).join(F.broadcast(ids), F.col("doc_id") == F.col("__id"))
    return saved(texts.select(text, F.col("__label").alias("label")), "sample")
