"""Near-duplicate documents by improved consistent weighted sampling.

A text is the set of its runs of five words, each weighted by its count times its inverse
document frequency. Consistent weighted sampling draws, for each hash function, one run of each
text such that two texts draw the same one with a probability equal to their weighted Jaccard
similarity. Bands of draws serve as keys for candidates, whose similarity is then computed.

Document frequencies come from a count-min sketch of fixed size over all documents. What a cell
holds on average is taken off its count, and runs in fewer documents than that average have the full
weight. With 400 runs a document these are the runs in less than 0.04% of all documents, at any size
of the corpus; a small corpus is counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumbung.llm.batches import with_text_results
from lumbung.llm.links import WeightedRuns, band_keys, linked_groups, text_key
from lumbung.llm.shingles import counted_runs, encoded, slices

SIMILARITY = 0.8
ROWS, BANDS = 4, 12
WIDTH_BITS, BLOCK = 20, 1 << 13
TABLE_BITS = 16

# Draws for the sampling: a hash function picks an entry for each run.
_random = np.random.default_rng(2)
_R = _random.gamma(2.0, 1.0, 1 << TABLE_BITS).astype(np.float32)
_LOG_C = np.log(_random.gamma(2.0, 1.0, 1 << TABLE_BITS)).astype(np.float32) - _R
_BETA = _random.random(1 << TABLE_BITS, np.float32)
_INVERSE_R = 1 / _R
_FACTORS = _random.integers(0, 1 << 31, ROWS * BANDS, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, ROWS * BANDS, np.uint32)


def _cells(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mask = np.uint64((1 << WIDTH_BITS) - 1)
    return (runs & mask).astype(np.int64), (runs >> np.uint64(64 - WIDTH_BITS)).astype(np.int64)


class Frequencies:
    """Weights of runs by how many documents have them."""

    def __init__(self, counts: np.ndarray, documents: int):
        load = counts.mean(axis=1, keepdims=True)
        found = np.maximum(counts - load, np.maximum(load, 1))
        self.weights = np.log1p(max(documents, 1) / found).astype(np.float32)

    @classmethod
    def of(cls, docs: DataFrame, text: str = "text") -> Frequencies:
        """Count the documents of every run in a sketch of two rows."""

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((2, 1 << WIDTH_BITS), np.int64)
            for batch in batches:
                data = [encoded(t) for t in batch.column(0).to_pylist()]
                for a, b in slices(data, 1 << 21):
                    for row, cells in zip(total, _cells(counted_runs(data[a:b])[0])):
                        row += np.bincount(cells, minlength=len(row))
            blocks = total.reshape(-1, BLOCK)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(blocks)), pa.int32()), pa.array([b.astype("<i4").tobytes() for b in blocks])],
                names=["block", "counts"],
            )

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, np.ndarray] = {}
            for batch in batches:
                for block, counts in zip(*(c.to_pylist() for c in batch.columns)):
                    sums[block] = sums.get(block, 0) + np.frombuffer(counts, "<i4").astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
                names=["block", "counts"],
            )

        schema = "block int, counts binary"
        blocks = docs.select(text).mapInArrow(count, schema).repartition("block").mapInArrow(add, schema)
        table = np.zeros((2 << WIDTH_BITS) // BLOCK * BLOCK, np.int64).reshape(-1, BLOCK)
        for block, counts in blocks.collect():  # the sketch: a fixed number of blocks
            table[block] = np.frombuffer(counts, np.int64)
        return cls(table.reshape(2, -1), docs.count())

    def __call__(self, runs: np.ndarray) -> np.ndarray:
        """Inverse document frequency of each run."""
        first, second = _cells(runs)
        return np.maximum(self.weights[0][first], self.weights[1][second])


def sampled(texts: list[bytes], frequencies: Frequencies) -> np.ndarray:
    """The draws of each text, one column per hash function; zeros for a text without words.

    A draw holds its value and the hash of the run drawn. In long texts many runs share an entry of
    the tables; of those with the same value the run with the smallest hash is drawn.
    """
    out = np.zeros((len(texts), len(_FACTORS)), np.int64)
    for a, b in slices(texts):
        runs, counts, n = counted_runs(texts[a:b])
        rows = a + np.flatnonzero(n)
        if not len(rows):
            continue
        starts = (np.cumsum(n) - n)[n > 0]
        log_weight = np.log(counts.astype(np.float32) * frequencies(runs))
        low = (runs >> np.uint64(32)).astype(np.uint32)
        for i in range(len(_FACTORS)):
            own = low * _FACTORS[i] + _SHIFTS[i]
            at = own >> np.uint32(32 - TABLE_BITS)
            beta = _BETA[at]
            step = np.floor(log_weight * _INVERSE_R[at] + beta) - beta
            value = (_LOG_C[at] - _R[at] * step).view(np.int32)
            value ^= (value >> 31) & 0x7FFFFFFF  # integers in the order of the numbers
            out[rows, i] = np.minimum.reduceat((value.astype(np.int64) << 32) | own, starts)
    return out


def weighted_runs(frequencies: Frequencies) -> WeightedRuns:
    """Runs of texts, each weighted by its count times its inverse document frequency."""

    def weighted(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        runs, counts, n = counted_runs(texts)
        return runs, counts * frequencies(runs), n

    return weighted


def near_duplicate_classes(
    docs: DataFrame, similarity: float = SIMILARITY, text: str = "text"
) -> DataFrame:
    """Every row's doc_id with the class of its text, as `lumbung.llm.links.linked_groups` states.

    Equal texts share a class, and so do texts linked by a weighted similarity of at least
    ``similarity``. Null texts count as empty.
    """
    frequencies = Frequencies.of(docs, text)

    def make():
        def keyed(texts):
            data = [encoded(t) for t in texts]
            draws = sampled(data, frequencies)
            keys = band_keys(draws.view(np.uint64), ROWS)
            return {"bands": [k if d.any() else [] for k, d in zip(keys, draws)]}

        return keyed

    keyed = docs.select("doc_id", text_key(text).alias("node"), text)
    keys = with_text_results(keyed, make, "bands array<bigint>", ("doc_id", "node"), text)
    return linked_groups(docs, keys, weighted_runs(frequencies), similarity, text)


def without_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` with one row of each class, that with the smallest doc_id.

    Of rows with the same id and text, the one with the smallest hash of all columns stays.
    """
    classes = near_duplicate_classes(docs, similarity)
    kept = classes.where("node = class_node").select(
        F.col("class_id").alias("__id"), F.col("node").alias("__kept")
    ).distinct()
    own = docs.withColumn("__node", text_key())
    same = (F.col("__node") == F.col("__kept")) & F.col("doc_id").eqNullSafe(F.col("__id"))
    hashed = F.xxhash64(*[F.col(c) for c, kind in docs.dtypes if "map<" not in kind])
    first = Window.partitionBy("__node", "doc_id").orderBy(hashed)
    rows = own.join(kept, same, "left_semi").withColumn("__row", F.row_number().over(first))
    return rows.where("__row = 1").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class of every document; class_id is the smallest doc_id of the class."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return near_duplicate_classes(docs).select("doc_id", "class_id")
