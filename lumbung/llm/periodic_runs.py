"""Stretches of text that repeat themselves: find them, and keep one period of each.

A run is a stretch of consecutive words in which words ``period`` apart are identical, with the
smallest such period, at least ``MIN_WORDS`` words and ``MIN_PERIODS`` periods long, that neither
neighbour extends. Generated and scraped pages are full of them.

Periods are searched by octave, 2**k up to 2**(k+1). A document longer than a tile is cut into
overlapping tiles whose length grows with the octave, so any task can solve any tile by itself. In
a tile, the words that follow each multiple of 2**k are looked up one octave further on; every
place where they come again is a possible period, and the Z-functions at that boundary, forwards
and backwards, say how far it holds. What tiles find are fragments of runs. They are shuffled by
document and period and stitched where they touch.

Documents are told apart by ``doc_id`` and the hash of their text, so null and repeated ids do no
harm; equal rows have equal runs. A null text has no words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_WORDS = 24
MIN_PERIODS = 3
TILE_WORDS = 1 << 17
_ANCHOR = 3  # words are compared in blocks of 2**3 at least: MIN_WORDS holds three of them
_SLAB = 1 << 20  # possible periods that are followed up at a time

RUNS = "array<struct<start: long, length: long, period: long>>"


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a text in UTF-8: what ASCII white space separates."""
    return text.split() if text else []


def word_numbers(words: list[bytes]) -> np.ndarray:
    """Words as numbers, equal where the words are."""
    numbers = defaultdict(count().__next__)
    return np.fromiter(map(numbers.__getitem__, words), np.uint64, len(words))


def _fingerprints(codes: np.ndarray) -> list[np.ndarray]:
    """For each k the fingerprints of the 2**k words from every place on."""
    levels = [codes]
    while len(levels[-1]) > 1 << (len(levels) - 1):
        last, step = levels[-1], 1 << (len(levels) - 1)
        mixed = (last[:-step] + np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(29)
        mixed += last[step:]
        mixed *= np.uint64(0x94D049BB133111EB)
        mixed ^= mixed >> np.uint64(32)
        levels.append(mixed)
    return levels


def _common_after(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words from ``a`` on equal those from ``b`` on, for pairs with a < b."""
    shift = np.zeros_like(a)
    for k in range(len(levels) - 1, -1, -1):
        level = levels[k]
        inside = b + shift < len(level)
        at = np.where(inside, shift, 0)
        same = inside & (level[np.minimum(a + at, len(level) - 1)] == level[np.minimum(b + at, len(level) - 1)])
        shift += same.astype(np.int64) << k
    return shift


def _common_before(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words before ``a`` equal those before ``b``, for pairs with a < b."""
    shift = np.zeros_like(a)
    for k in range(len(levels) - 1, -1, -1):
        level, size = levels[k], 1 << k
        left, right = a - shift - size, b - shift - size
        same = (left >= 0) & (level[np.maximum(left, 0)] == level[np.clip(right, 0, len(level) - 1)])
        shift += same.astype(np.int64) << k
    return shift


def _primitive(found: np.ndarray) -> np.ndarray:
    """Fragments (start, end, period) without those whose period is a multiple of another's."""
    found = np.unique(found, axis=0)
    new = np.ones(len(found), bool)
    new[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    least = found[np.maximum.accumulate(np.where(new, np.arange(len(found)), 0)), 2]
    return found[new | (found[:, 2] % least != 0)]


def solve_tile(codes: np.ndarray, low: int, high: int) -> np.ndarray:
    """Fragments (start, end, period) of the runs in a tile with periods from 2**low to 2**high.

    Every run with three periods or more in the tile is found, as far as the tile reaches.
    """
    found = [np.zeros((0, 3), np.int64)]
    levels = _fingerprints(codes)
    for octave in range(low, high):
        k = max(octave, _ANCHOR)
        if k >= len(levels) or MIN_PERIODS << octave > len(codes):
            break
        level, step = levels[k], 1 << k
        for period in range(1 << octave, 2 << octave) if octave < _ANCHOR else (None,):
            if period is None:
                # Each block against all places of the next: one octave of distances.
                rows = -(-len(level) // step)
                grid = np.zeros(rows * step, np.uint64)
                grid[: len(level)] = level
                grid = grid.reshape(rows, step)
                row, place = np.nonzero(grid[1:] == grid[:-1, :1])
                anchors, periods = row * step, place + step
                inside = anchors + periods < len(level)
                anchors, periods = anchors[inside], periods[inside]
            else:
                anchors = np.arange(0, len(level) - period, step)
                anchors = anchors[level[anchors] == level[anchors + period]]
                periods = np.full_like(anchors, period)
            for cut in range(0, len(anchors), _SLAB):
                a, q = anchors[cut : cut + _SLAB], periods[cut : cut + _SLAB]
                start = a - _common_before(levels, a, a + q)
                end = a + q + _common_after(levels, a, a + q)
                long = end - start >= MIN_PERIODS * q
                if long.any():
                    found.append(_primitive(np.stack([start, end, q], axis=1)[long]))
    return _primitive(np.concatenate(found)) if len(found) > 1 else found[0]


def tiles_of(n: int, tile: int) -> Iterator[tuple[int, int, int, int]]:
    """(low, high, start, end) of the tiles of a document of ``n`` words; ``tile`` is 128 or more.

    Tiles overlap by half, which is four times the longest period searched in them or more, so
    any three periods of a run lie in one tile.
    """
    low, high, size = 0, tile.bit_length() - 4, tile
    while MIN_PERIODS << low <= n:
        start = 0
        while True:
            yield low, high, start, min(start + size, n)
            if start + size >= n:
                break
            start += size // 2
        low, high, size = high, high + 1, size * 2


def _fragment_rows(batch: pa.RecordBatch, row: int, start: int, found: np.ndarray) -> pa.RecordBatch:
    rows = pa.array(np.full(len(found), row))
    return pa.RecordBatch.from_arrays(
        [
            batch.column("doc_id").take(rows),
            batch.column("hash").take(rows),
            pa.array(found[:, 0] + start),
            pa.array(found[:, 1] + start),
            pa.array(found[:, 2]),
            pa.nulls(len(found), pa.int32()),
            pa.nulls(len(found), pa.binary()),
        ],
        names=["doc_id", "hash", "start", "end", "period", "octave", "codes"],
    )


def _fragments(docs: DataFrame, tile: int) -> DataFrame:
    """Fragments of runs: doc_id, hash, start, end, period.

    Documents of one tile are solved where they are read. The tiles of longer ones are dealt over
    all tasks first; then ``octave`` is set, ``period`` the octave after the last, and ``codes``
    are the words.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, hash long, start long, end long, period long, octave int, codes binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(batch.column("text")):
                words = words_of(text.as_py())
                if len(words) < MIN_WORDS:
                    continue
                codes = word_numbers(words)
                if len(codes) <= tile:
                    found = solve_tile(codes, 0, len(codes).bit_length())
                    if len(found):
                        yield _fragment_rows(batch, row, 0, found)
                    continue
                for low, high, start, end in tiles_of(len(codes), tile):
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column("doc_id").slice(row, 1),
                            batch.column("hash").slice(row, 1),
                            pa.array([start]),
                            pa.array([end]),
                            pa.array([high]),
                            pa.array([low], pa.int32()),
                            pa.array([codes[start:end].astype("<u4").tobytes()], pa.binary()),
                        ],
                        names=["doc_id", "hash", "start", "end", "period", "octave", "codes"],
                    )

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            solved = np.array(batch.column("octave").is_null())
            yield batch.filter(pa.array(solved))
            for row in np.flatnonzero(~solved):
                low, high, start, codes = (
                    batch.column(c)[row].as_py() for c in ("octave", "period", "start", "codes")
                )
                found = solve_tile(np.frombuffer(codes, "<u4").astype(np.uint64), low, high)
                yield _fragment_rows(batch, row, start, found)

    texts = docs.select("doc_id", F.xxhash64("text").alias("hash"), F.col("text").cast("binary").alias("text"))
    spread = texts.mapInArrow(cut, schema).repartition("doc_id", "hash", "period", "start")
    return spread.mapInArrow(solve, schema).drop("octave", "codes")


def find_runs(docs: DataFrame, tile: int = TILE_WORDS) -> DataFrame:
    """The runs of every text: doc_id, hash (``xxhash64`` of the text), start, length, period.

    ``start`` is the number of the run's first word, from 0. Texts without runs have no row.
    """
    fragments = _fragments(docs, tile)
    # Fragments of one run share a period's length of words or more, so they touch also where a
    # word is only counted as equal to the one a period later.
    inside = Window.partitionBy("doc_id", "hash", "period").orderBy("start", "end")
    before = F.max(F.col("end") - F.col("period")).over(inside.rowsBetween(Window.unboundedPreceding, -1))
    numbered = fragments.withColumn("__new", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
    numbered = numbered.withColumn("__run", F.sum("__new").over(inside))
    whole = numbered.groupBy("doc_id", "hash", "period", "__run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    # A stretch of three periods or more has its smallest period and multiples of it.
    smallest = whole.groupBy("doc_id", "hash", "start", "end").agg(F.min("period").alias("period"))
    length = F.col("end") - F.col("start")
    return smallest.where(length >= F.greatest(F.lit(MIN_WORDS), MIN_PERIODS * F.col("period"))).select(
        "doc_id", "hash", "start", length.alias("length"), "period"
    )


def with_runs(docs: DataFrame, tile: int = TILE_WORDS) -> DataFrame:
    """All rows and columns of ``docs`` and ``runs``, an array ordered by start and period.

    A column called ``runs`` is replaced.
    """
    docs = docs.drop("runs")
    runs = F.array_sort(F.collect_list(F.struct("start", "period", "length")))
    found = find_runs(docs, tile).groupBy(F.col("doc_id").alias("__id"), F.col("hash").alias("__hash"))
    found = found.agg(runs.alias("__runs"))
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__hash"))
    ordered = F.transform("__runs", lambda r: F.struct(r["start"].alias("start"), r["length"].alias("length"), r["period"].alias("period")))
    return docs.join(found, same, "left").select(
        *docs.columns, F.coalesce(ordered, F.array().cast(RUNS)).alias("runs")
    )


def collapsed_text(text: str = "text", runs: str = "runs") -> Column:
    """The words of a text joined by single spaces, with only the first period of each run."""

    @F.arrow_udf("string")
    def collapse(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts.to_pylist(), found.to_pylist()):
            words = words_of(text)
            if spans:
                keep = np.ones(len(words), bool)
                for run in spans:
                    keep[run["start"] + run["period"] : run["start"] + run["length"]] = False
                words = [words[i] for i in np.flatnonzero(keep)]
            out.append(b" ".join(words).decode())
        return pa.array(out, pa.string())

    return collapse(F.col(text).cast("binary"), F.col(runs))


def strongest_run(runs: str = "runs") -> Column:
    """The run with the most repetitions; ties go to the first, then to the shorter period.

    Lengths are compared as fractions of whole numbers, so no rounding decides.
    """

    def stronger(a: Column, b: Column) -> Column:
        here, there = a["length"] * b["period"], b["length"] * a["period"]
        return F.when(a["length"].isNull() | (there > here), b).otherwise(a)

    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    return F.reduce(runs, none, stronger)


def run_report(docs: DataFrame, tile: int = TILE_WORDS) -> DataFrame:
    """For each row of ``docs``: its runs in numbers, and checksums of them and of the collapsed text.

    start, length, period and exponent_milli (thousandths of length / period) describe the run with
    the most repetitions and are null without one.
    """
    best = F.col("__best")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (
        with_runs(docs.select("doc_id", "text"), tile)
        .withColumn("__best", strongest_run())
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            *[best[c].alias(c) for c in ("start", "length", "period")],
            F.expr("1000 * __best.length div __best.period").alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2(collapsed_text(), 256).alias("collapsed_sha256"),
        )
    )
