"""Prepare a corpus for training: filter, deduplicate, mix and encode its documents.

Each stage takes the documents that the one before kept and returns their columns; the last
returns their tokens. `run` writes the result of every stage to the shared folder and reads it
again, so a lost executor repeats part of one stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.llm import mixture, near_duplicates, pieces, repeated_text, toxicity
from lumbung.llm.storage import saved


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not score as toxic."""
    model = toxicity.ToxicityModel.learned(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    # The score gets a name of its own among the columns of the documents.
    names = {c: f"__{i}" if c != "text" else c for i, c in enumerate(docs.columns)}
    scored = toxicity.with_toxicity(docs.withColumnsRenamed(names), model, list(names.values()))
    kept = scored.where(F.col("score") < toxicity.THRESHOLD)
    return kept.select(*[F.col(new).alias(c) for c, new in names.items()])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.without_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur earlier in the corpus."""
    cut = repeated_text.without_repeats(docs).withColumn("text", repeated_text.as_text())
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast("long"))
    return cut.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the proportions of the mix, each as often as it is read."""
    mixed = mixture.mixed(docs.withColumn("domain", mixture.length_domain("text")))
    return mixed.withColumn("__copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document, and the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)
    return pieces.with_pieces(docs, model, ("doc_id", "lang", "source"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated text", cut_repeats),
    ("mixture", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "stage")
    return docs
