"""Group texts by similarity from keys that similar texts share.

Equal texts are one text from the start. Texts that share a key are candidates. Comparing all
candidates with each other would square the size of a group, so each key's texts are first
compared with one pivot; a group of near copies is then a star of links. Texts that share a key
and are still in different groups are compared with another pivot, and at last all of them with
each other: as pairs where a key has few texts, in blocks of bounded size where it has many. So
no two texts that share a key and are similar end up apart. Groups are the connected components
of the links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumbung.llm.shingles import encoded, mix
from lumbung.llm.storage import saved

PIVOT_ROUNDS = 1
PAIRWISE = 32  # texts of a key up to which they are compared as pairs, beyond it in blocks
BLOCK_BYTES, ROW_BYTES = 1 << 18, 256
# Distinct runs of each text in ascending order, their weights, and how many each text has.
WeightedRuns = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray, np.ndarray]]


def text_key(text: str = "text") -> Column:
    """Digest of a text; a null text counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def band_keys(rows: np.ndarray, size: int) -> np.ndarray:
    """Hashes of consecutive groups of ``size`` places of unsigned signatures, a column per band."""
    out = []
    for i in range(0, rows.shape[1] - size + 1, size):
        h = np.full(len(rows), i + 1, np.uint64)
        for j in range(i, i + size):
            h = mix(h * np.uint64(0x9E3779B97F4A7C15) + rows[:, j])
        out.append(h)
    return np.stack(out, axis=1).astype(np.int64)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node but the roots.

    ``links`` has the columns a and b. Large-star and small-star steps alternate until every
    component is a star around its smallest node; each step is an aggregation and a join.
    """
    edges = saved(
        links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "edges",
    )
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        least = least.select(F.col("u").alias("w"), F.least("m", "u").alias("m"))
        large = (
            both.where("v > u").join(least, F.col("u") == F.col("w")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        ).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m")).withColumnRenamed("u", "w")
        small = large.join(least, F.col("u") == F.col("w"))
        small = small.select("u", F.col("m").alias("v")).union(small.select("v", "m"))
        edges = saved(small.where("u != v").distinct(), "edges")
        new = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if new == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = new


def similarities(
    runs: np.ndarray, weights: np.ndarray, others: np.ndarray, other_weights: np.ndarray, owner: np.ndarray, n: int
) -> np.ndarray:
    """Weighted Jaccard similarity of one text to each of ``n`` others; 1 where both have no runs.

    ``owner`` says which of the others each of their runs belongs to.
    """
    both = np.zeros(n)
    if len(runs):
        at = np.minimum(np.searchsorted(runs, others), len(runs) - 1)
        hit = runs[at] == others
        both = np.bincount(owner[hit], np.minimum(weights[at[hit]], other_weights[hit]), n)
    total = weights.sum(dtype=np.float64) + np.bincount(owner, other_weights, n) - both
    return np.divide(both, total, out=np.ones(n), where=total > 0)


def similarity(weighted_runs: WeightedRuns, a: bytes, b: bytes) -> float:
    """Weighted Jaccard similarity of two texts."""
    runs, weights, (n, m) = weighted_runs([a, b])
    return similarities(runs[:n], weights[:n], runs[n:], weights[n:], np.zeros(m, np.int64), 1)[0]


def _verified(pairs: DataFrame, texts: DataFrame, weighted_runs: WeightedRuns, least: float) -> DataFrame:
    """The pairs (a, b) whose texts have a similarity of ``least`` or more."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (batch.column(c).to_pylist() for c in ("x", "y"))
            good = [similarity(weighted_runs, encoded(p), encoded(q)) >= least for p, q in zip(x, y)]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    first = texts.select(F.col("node").alias("a"), F.col("text").alias("x"))
    second = texts.select(F.col("node").alias("b"), F.col("text").alias("y"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "x", "y").mapInArrow(
        check, "a binary, b binary"
    )


def _links_in_blocks(
    placed: DataFrame, bands: DataFrame, texts: DataFrame, weighted_runs: WeightedRuns, least: float
) -> DataFrame:
    """Links (a, b) between the groups that meet in a key, for keys with many texts.

    ``placed`` has the texts of each key and their present groups. The texts outside a key's
    largest group are compared with all texts of the key. Both sides are dealt into blocks by
    size, and each task holds one block of either side. A pair that shares several keys is
    compared under the first of them. Of a text's links to one group a single one is returned.
    """

    def compare(rows: pa.Table) -> pa.Table:
        key = rows.column("key")[0].as_py()
        names = {r: i for i, r in enumerate(sorted(set(rows.column("root").to_pylist())))}
        sides = []
        for side in (True, False):
            part = rows.filter(pa.array([s is side for s in rows.column("asks").to_pylist()], pa.bool_()))
            column = {c: part.column(c).to_pylist() for c in ("node", "root", "main", "bands", "text")}
            runs = weighted_runs([encoded(t) for t in column["text"]]) if part.num_rows else None
            roots = np.array([names[r] for r in column["root"]], np.int64)
            sides.append((column["node"], roots, np.array(column["main"], bool), np.array(column["bands"], np.int64), runs))
        (nodes, roots, _, keys, own), (others, other_roots, main, other_keys, their) = sides
        found = []
        if nodes and others:
            ends = np.cumsum(own[2])
            owner = np.repeat(np.arange(len(others)), their[2])
            for i, node in enumerate(nodes):
                same = other_keys == keys[i]
                # Two texts outside the largest group meet twice; the lower group asks.
                wanted = (keys[i][same.argmax(axis=1)] == key) & same.any(axis=1)
                wanted &= (other_roots != roots[i]) & (main | (roots[i] < other_roots))
                if not wanted.any():
                    continue
                at, of = wanted[owner], slice(ends[i] - own[2][i], ends[i])
                alike = similarities(own[0][of], own[1][of], their[0][at], their[1][at], owner[at], len(others))
                linked = np.flatnonzero(wanted & (alike >= least))
                _, first = np.unique(other_roots[linked], return_index=True)
                found += [(node, others[j]) for j in linked[first]]
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary())})

    sizes = texts.select("node", (F.octet_length("text") + F.lit(ROW_BYTES)).cast("long").alias("size"))
    roots = placed.join(sizes, "node").groupBy("key", "root").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    keys = roots.groupBy("key").agg(F.max(F.struct("n", "root", "size")).alias("top"), F.sum("size").alias("size"))
    keys = keys.select(
        "key",
        F.col("top.root").alias("largest"),
        F.ceil((F.col("size") - F.col("top.size")) / BLOCK_BYTES).alias("asking"),
        F.ceil(F.col("size") / BLOCK_BYTES).alias("asked"),
    )
    rows = placed.select("key", "node", "root").join(keys, "key").withColumn("main", F.col("root") == F.col("largest"))
    columns = ["key", "node", "root", "main"]

    def dealt(side: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(side)).alias(side)

    def every(side: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(side) - 1)).alias(side)

    asks = rows.where("not main").select(*columns, dealt("asking"), every("asked"), F.lit(True).alias("asks"))
    answers = rows.select(*columns, every("asking"), dealt("asked"), F.lit(False).alias("asks"))
    blocks = asks.union(answers).join(bands, "node").join(texts, "node")
    return blocks.groupBy("key", "asking", "asked").applyInArrow(compare, "a binary, b binary")


def linked_groups(
    docs: DataFrame, keys: DataFrame, weighted_runs: WeightedRuns, least: float, text: str = "text"
) -> DataFrame:
    """Every row's ``doc_id``, ``node`` (digest of its text), ``class_id`` and ``class_node``.

    ``keys`` has doc_id, node and the array ``bands`` of each row of ``docs``: as many keys for
    every text, or none. Texts are linked if they share a key and the weighted Jaccard similarity
    of their runs is at least ``least``. A class is named
    after its row with the smallest doc_id. Null ids come after all others; rows that repeat an
    id are told apart by their texts.
    """
    keys = saved(keys, "band-keys")
    nodes = saved(
        keys.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.any_value("bands").alias("bands")), "texts"
    )
    entries = nodes.select("node", F.explode("bands").alias("key"))
    sizes = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = saved(entries.join(sizes, "key"), "shared-keys")
    # The pivot is the text whose keys the most texts share: the original rather than a copy.
    ranks = shared.groupBy("node").agg(F.sum("n").alias("rank"))
    shared = saved(shared.join(ranks, "node").select("key", "node", "rank"), "shared-keys")
    top = F.max(F.struct("rank", F.col("node").alias("pivot"))).alias("top")
    pivots = shared.groupBy("key").agg(top).select("key", "top.pivot")

    # One row with each text that has a candidate.
    wanted = shared.select("node").distinct().join(nodes.select("node", "doc_id"), "node")
    own = docs.select("doc_id", text_key(text).alias("node"), F.coalesce(text, F.lit("")).alias("text"))
    same = (own.node == wanted.node) & own.doc_id.eqNullSafe(wanted.doc_id)
    texts = own.join(wanted, same, "left_semi").select("node", "text").dropDuplicates(["node"])
    texts = saved(texts, "candidates")

    pairs = shared.join(pivots, "key").where("node != pivot")
    pairs = pairs.select(F.least("pivot", "node").alias("a"), F.greatest("pivot", "node").alias("b"))
    pairs = saved(pairs.distinct(), "pairs")
    links = saved(_verified(pairs, texts, weighted_runs, least), "links")
    tested, roots = pairs, components(links)

    def meeting(turn: int) -> DataFrame:
        """The texts of each key whose texts are in different groups, with a pivot and their number."""
        placed = shared.select("key", "node").join(roots, "node", "left")
        placed = placed.withColumn("root", F.coalesce("root", "node"))
        split = placed.groupBy("key").agg(
            F.min("root").alias("low"),
            F.max("root").alias("high"),
            F.count("*").alias("n"),
            F.min(F.struct(F.xxhash64(F.lit(turn), "node").alias("h"), "node", "root")).alias("pivot"),
        )
        return saved(placed.join(split.where("low != high").select("key", "pivot", "n"), "key"), "split-keys")

    def untested(pairs: DataFrame) -> DataFrame:
        ordered = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        return saved(ordered.distinct().join(tested, ["a", "b"], "left_anti"), "pairs")

    for turn in range(1, PIVOT_ROUNDS + 1):
        placed = meeting(turn)
        pairs = placed.where("root != pivot.root").select(F.col("pivot.node").alias("a"), F.col("node").alias("b"))
        pairs = untested(pairs)
        tested = tested.union(pairs)
        found = saved(_verified(pairs, texts, weighted_runs, least), "links")
        if not found.isEmpty():
            links = links.union(found)
            roots = components(links)

    placed = meeting(0)
    few = placed.where(F.col("n") <= PAIRWISE)
    left = few.select("key", F.col("node").alias("a"), F.col("root").alias("root_a"))
    right = few.select("key", F.col("node").alias("b"), "root")
    pairs = untested(left.join(right, "key").where("root_a < root").select("a", "b"))
    many = placed.where(F.col("n") > PAIRWISE)
    found = _verified(pairs, texts, weighted_runs, least).union(
        _links_in_blocks(many, nodes.select("node", "bands"), texts, weighted_runs, least)
    )
    found = saved(found, "links")
    if not found.isEmpty():
        roots = components(links.union(found))

    joined = nodes.select("node", "doc_id").join(roots, "node", "left")
    joined = joined.withColumn("root", F.coalesce("root", "node"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "node")).alias("first")
    classes = joined.groupBy("root").agg(first)
    members = joined.join(classes, "root").select(
        "node", F.col("first.doc_id").alias("class_id"), F.col("first.node").alias("class_node")
    )
    return keys.select("doc_id", "node").join(members, "node").select("doc_id", "node", "class_id", "class_node")
