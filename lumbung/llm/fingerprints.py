"""MinHash fingerprints of documents.

A fingerprint holds, for each of ``PERMUTATIONS`` universal hash functions, the smallest value
over the text's runs of five words. The share of equal places in two fingerprints estimates the
Jaccard similarity of the sets of runs. Bands of a fingerprint serve as join keys to find
similar documents, whose similarity is then computed from the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.llm.batches import with_text_results
from lumbung.llm.links import band_keys, linked_groups, text_key
from lumbung.llm.shingles import counted_runs, encoded, shingles, slices

PERMUTATIONS = 128
ROWS = 5
SIMILARITY = 0.8
EMPTY = 0xFFFFFFFF
_draws = np.random.default_rng(10)
_FACTORS = _draws.integers(0, 1 << 31, PERMUTATIONS, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _draws.integers(0, 1 << 32, PERMUTATIONS, np.uint32)


def signatures(texts: list[bytes]) -> np.ndarray:
    """One row of minima for each text; a text without words has the largest value throughout."""
    out = np.full((len(texts), PERMUTATIONS), EMPTY, np.uint32)
    for a, b in slices(texts):
        runs, n = shingles(texts[a:b])
        rows = a + np.flatnonzero(n)
        if not len(rows):
            continue
        starts = (np.cumsum(n) - n)[n > 0]
        low = (runs >> np.uint64(32)).astype(np.uint32)
        for i in range(PERMUTATIONS):
            out[rows, i] = np.minimum.reduceat(low * _FACTORS[i] + _SHIFTS[i], starts)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal places, row by row."""
    return (a == b).mean(axis=1)


def fingerprint_texts(rows: np.ndarray) -> list[str]:
    """Signatures as hexadecimal strings, eight digits for each place.

    Minima shrink as texts grow, so only all their bits tell long texts apart.
    """
    return [row.tobytes().hex() for row in rows.astype(">u4")]


def equal_runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of texts, all of the same weight."""
    runs, _, n = counted_runs(texts)
    return runs, np.ones(len(runs)), n


def similar_documents(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id and ``class_id`` of every document: classes are linked by pairs of texts whose
    Jaccard similarity is at least ``similarity``. Null texts count as empty; all texts without
    words form one class."""

    def make():
        def banded(texts):
            data = [encoded(t) for t in texts]
            return {"bands": list(band_keys(signatures(data), ROWS))}

        return banded

    keyed = docs.select("doc_id", text_key().alias("node"), "text")
    keys = with_text_results(keyed, make, "bands array<bigint>", ("doc_id", "node"))
    return linked_groups(docs, keys, equal_runs, similarity)


def edited(text: str, following: str) -> str:
    """The text with its last third replaced by the beginning of the following one."""
    n = len(text) // 3
    return text[: len(text) - n] + following[:n]


def with_next(docs: DataFrame, text: str = "text") -> DataFrame:
    """doc_id, text and ``follows``, arranged so that each partition can pair neighbours.

    In descending doc_id order each row is followed by the row that comes next, and after the
    last partition row the first row of the next range comes once more, with ``follows`` true.
    The ranges end at ids that occur, so the rows to repeat are known beforehand.
    """
    docs = docs.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("__key"), "doc_id", text)
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / ranges for i in range(1, ranges)]
    found = docs.agg(
        F.percentile_approx("__key", steps or [1.0], 100 * ranges), F.max("__key")
    ).first()
    cuts = np.unique([*(found[0] or []), *([found[1]] if found[1] is not None else [])]).astype(np.int64)
    n = max(1, len(cuts))

    @F.pandas_udf("array<struct<part: int, follows: boolean>>")
    def places(keys):
        import pandas as pd

        at = np.searchsorted(cuts, keys.to_numpy())
        head = cuts[at] == keys.to_numpy()
        return pd.Series(
            [
                [(int(k), False), (int(k + 1) % n, True)] if h else [(int(k), False)]
                for k, h in zip(at, head)
            ]
        )

    return (
        docs.select("*", F.inline(places("__key")))
        .repartitionById(n, "part")
        .sortWithinPartitions("follows", F.desc("__key"), text)
        .select("doc_id", F.coalesce(text, F.lit("")).alias("text"), "follows")
    )


def edited_likeness(docs: DataFrame, text: str = "text") -> DataFrame:
    """Fingerprints of every text and of its edited form, and how alike they and the next are.

    Null texts count as empty and null ids come last. Rows that share an id follow each other in
    the order of their texts.
    """
    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string,"
        " edited_fingerprint string, near_edited double, near_next double"
    )

    def compare(ids: list, texts: list[str]) -> pa.RecordBatch:
        changed = [edited(a, b).encode() for a, b in zip(texts, texts[1:])]
        own, other = signatures([t.encode() for t in texts]), signatures(changed)
        columns = [
            pa.array(ids[:-1], pa.int64()),
            pa.array([len(t) for t in texts[:-1]], pa.int64()),
            pa.array([hashlib.sha256(t).hexdigest() for t in changed]),
            pa.array(fingerprint_texts(own[:-1])),
            pa.array(fingerprint_texts(other)),
            pa.array(likeness(own[:-1], other)),
            pa.array(likeness(own[:-1], own[1:])),
        ]
        return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in schema.split(", ")])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list = []
        texts: list[str] = []
        complete = False
        for batch in batches:
            if complete:
                continue
            rows = [c.to_pylist() for c in batch.columns]
            own = rows[2].count(False)
            complete = own < len(rows[2])
            ids += rows[0][: own + complete]  # one row of the next range is enough
            texts += rows[1][: own + complete]
            if len(ids) > 1:
                yield compare(ids, texts)
            del ids[:-1], texts[:-1]

    return with_next(docs, text).mapInArrow(neighbours, schema)


def fingerprinted_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents and their likeness to edited texts and neighbours."""
    return edited_likeness(spark.read.parquet(f"{source_dir}/documents.parquet"))
