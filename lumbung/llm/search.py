r"""Ranked lexical search over a length-stratified index.

A term's share in a document's score depends on how often it occurs there (tf), on how rare it is,
and on the document's length, as a whole number m: 25 + 75 * length / mean length. Documents of equal
m form a stratum. The index keeps the postings of a stratum by term and tf, so a share is computed
once for all documents that have the term equally often. The highest tf of each term bounds what
any document of the stratum can score; strata are visited from the highest bound down, and one
whose bound is below an item's tenth best score so far is not visited for it.

The index is a Parquet folder of packs, each made where its documents are read, so no text is
shuffled. A pack holds the strata of about PACK_WORDS words in slices of at most SLICE documents, so
its size is bounded however many documents are equally long. Every document is indexed and every
answer is exact. Items are searched in blocks of about BLOCK, each of
which goes through the whole index.

A term is a stretch of letters, digits and characters outside ASCII, with A to Z in lower case. A
null text has none. Null ids rank behind others of equal score.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumbung.llm.storage import new_folder, saved

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# What each byte of a UTF-8 text becomes: itself, its lower case, or a space between terms.
_TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256)
)
PACK_WORDS = 1 << 18
SLICE = 1024
BLOCK = 256
# Packs are large rows: writers and readers hold a few at a time, not a whole file's.
ROW_GROUPS = {"parquet.block.size": 8 << 20, "parquet.page.size.row.check.min": 1}
_NO_ID = np.iinfo(np.int64).max

# doc_ids are ordered by slice. Groups are the (slice, term, tf) that occur, in that order; ends are
# where their postings end, and postings are places in doc_ids.
PACK = (
    "words long, doc_ids array<bigint>, slice_ms array<bigint>, slice_ends array<int>, terms array<string>,"
    " dfs array<int>, slices array<int>, codes array<int>, tfs array<int>, ends array<int>, postings array<int>"
)
_NAMES = [column.split()[0] for column in PACK.split(", ")]
_TYPES = [pa.int64(), pa.int64(), *[pa.int32()] * 7]


def terms_of(text: str) -> Column:
    """The terms of a text column, with repeats."""
    return F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(TERM), F.lit(0))


def _terms(text: pa.Scalar) -> list[bytes]:
    """`terms_of` for one text in UTF-8."""
    return (text.as_py() or b"").translate(_TERM_BYTES).split()


def _packed(lengths: list[int], ids: list, ms: list[int], codes: list[np.ndarray], terms: int, most: int) -> list:
    """The columns of a pack, but for its terms; ``most`` documents make a slice."""
    by_m = np.argsort(ms, kind="stable")
    ms = np.array(ms)[by_m]
    stratum = np.cumsum(np.append(False, ms[1:] != ms[:-1]))
    inside = np.arange(len(ms)) - np.searchsorted(stratum, stratum)
    slice_of = np.cumsum(np.append(0, (inside % most == 0)[1:]))
    docs = np.repeat(np.argsort(by_m), lengths)
    pairs, tf = np.unique(docs * terms + np.concatenate(codes), return_counts=True)
    doc, code = np.divmod(pairs, terms)
    place = slice_of[doc] * terms + code
    order = np.lexsort((tf, place))
    place, tf = place[order], tf[order]
    last = np.append((place[1:] != place[:-1]) | (tf[1:] != tf[:-1]), True)
    slices, group_codes = np.divmod(place[last], terms)
    slice_ends = np.append(np.flatnonzero(np.diff(slice_of)) + 1, len(ms))
    return [
        [ids[i] for i in by_m], ms[slice_ends - 1], slice_ends, np.bincount(code, minlength=terms),
        slices, group_codes, tf[last], np.flatnonzero(last) + 1, doc[order],
    ]


def build_index(
    docs: DataFrame, path: str, text: str = "text", pack_words: int = PACK_WORDS, slice_docs: int = SLICE
) -> None:
    """Index every document of ``docs`` (doc_id and ``text``) in the new folder ``path``."""
    texts = docs.select("doc_id", F.col(text).cast("binary").alias("text"))

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = [len(_terms(text)) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array([sum(map(bool, lengths))]), pa.array([sum(lengths)])], names=["docs", "words"])

    counted = texts.select("text").mapInArrow(count_terms, "docs long, words long")
    totals = counted.agg(F.sum("docs").alias("docs"), F.sum("words").alias("words")).first()

    def packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, ids, codes = [], [], []
        terms, held = defaultdict(count().__next__), 0

        def flush() -> pa.RecordBatch:
            ms = [25 + 75 * n * totals.docs // totals.words for n in lengths]
            lists = [pa.array([c], pa.list_(t)) for c, t in zip(_packed(lengths, ids, ms, codes, len(terms), slice_docs), _TYPES)]
            lists.insert(3, pa.array([list(terms)], pa.list_(pa.binary())).cast(pa.list_(pa.string())))
            return pa.RecordBatch.from_arrays([pa.array([held]), *lists], names=_NAMES)

        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                words = _terms(text)
                if not words:
                    continue
                codes.append(np.fromiter(map(terms.__getitem__, words), np.int64, len(words)))
                lengths.append(len(words))
                ids.append(doc_id.as_py())
                held += len(words)
                if held >= pack_words:
                    yield flush()
                    lengths, ids, codes = [], [], []
                    terms, held = defaultdict(count().__next__), 0
        if lengths:
            yield flush()

    written = texts.mapInArrow(packs, PACK).write.options(**ROW_GROUPS).option("compression", "zstd")
    written.parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PACK).parquet(path)


def _weighted_items(index: DataFrame, items: DataFrame) -> DataFrame:
    """A row per block of items: an array of (item, item_id, term, weight).

    A term's weight falls with the number of documents that hold it, and counts as often as the
    item repeats the term. Terms that no document holds are left out.
    """
    documents = index.agg(F.sum(F.size("doc_ids"))).first()[0] or 0
    items = items.select("item_id", "text").distinct()
    blocks = -(-items.count() // BLOCK) or 1
    item = F.xxhash64("item_id", "text")
    asked = items.select("item_id", item.alias("item"), F.explode(terms_of("text")).alias("term"))
    asked = asked.groupBy("item", "item_id", "term").agg(F.count("*").alias("times"))
    held = index.select(F.inline(F.arrays_zip("terms", "dfs"))).select(F.col("terms").alias("term"), "dfs")
    held = held.join(asked.select("term").distinct(), "term").groupBy("term").agg(F.sum("dfs").alias("df"))
    rarity = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.col("df") + 1)))
    entry = F.struct("item", "item_id", "term", (F.col("times") * rarity).cast("long").alias("weight"))
    return asked.join(held, "term").groupBy(F.pmod("item", F.lit(blocks)).alias("block")).agg(
        F.collect_list(entry).alias("entries")
    )


class _Best:
    """The ``k`` best documents of each item so far."""

    def __init__(self, items: int, k: int):
        self.scores, self.ids = np.zeros((items, k)), np.full((items, k), _NO_ID)

    def least(self) -> np.ndarray:
        """What a document must score to be among them, at least; 1 while there is room."""
        return np.maximum(self.scores[:, -1], 1)

    def add(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores[item], scores), np.append(self.ids[item], ids)
        order = np.lexsort((ids, -scores))[: self.scores.shape[1]]
        self.scores[item], self.ids[item] = scores[order], ids[order]


def _search_pack(pack: dict, terms: pa.Array, weights: np.ndarray, best: _Best) -> None:
    """Score the documents of a pack; ``weights`` has a row per term and a column per item.

    All scores are whole numbers below 2**53, so sums of doubles are exact in any order.
    """
    asked = np.asarray(pc.fill_null(pc.index_in(pack["terms"], value_set=terms), -1))
    term = asked[pack["codes"]]
    groups = np.flatnonzero(term >= 0)
    term, tf, slices = term[groups], pack["tfs"][groups].astype(np.int64), pack["slices"][groups]
    gains = (1_000_000_000 * tf // (1000 * tf + 8 * pack["slice_ms"][slices])).astype(np.float64)
    first_of = np.searchsorted(slices, np.arange(len(pack["slice_ms"]) + 1))
    highest = np.append((term[1:] != term[:-1]) | (slices[1:] != slices[:-1]), True)[: len(term)]
    bounds = np.zeros((len(pack["slice_ms"]), weights.shape[1]))
    for s, (a, b) in enumerate(zip(first_of, first_of[1:])):
        top = np.flatnonzero(highest[a:b]) + a
        bounds[s] = gains[top] @ weights[term[top]]
    starts = np.append(0, pack["ends"])
    for s in np.argsort(-bounds.max(axis=1, initial=0)):
        open_items = np.flatnonzero(bounds[s] >= best.least())
        if not len(open_items):
            continue
        a, b = first_of[s], first_of[s + 1]
        first_doc, end_doc = (pack["slice_ends"][s - 1] if s else 0), pack["slice_ends"][s]
        present, column = np.unique(term[a:b], return_inverse=True)
        sizes = starts[groups[a:b] + 1] - starts[groups[a:b]]
        at = np.repeat(starts[groups[a:b]] - np.append(0, np.cumsum(sizes)[:-1]), sizes) + np.arange(sizes.sum())
        shares = np.zeros((end_doc - first_doc, len(present)))
        shares[pack["postings"][at] - first_doc, np.repeat(column, sizes)] = np.repeat(gains[a:b], sizes)
        scores = shares @ weights[np.ix_(present, open_items)]
        good = scores >= best.least()[open_items]
        for i in np.flatnonzero(good.any(axis=0)):
            rows = np.flatnonzero(good[:, i])
            best.add(open_items[i], scores[rows, i], pack["doc_ids"][first_doc + rows])


def search(index: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents with a score above 0 for each of ``items`` (item_id, text).

    Returns item_id, rank from 1, doc_id and score; equal scores rank by ascending doc_id. Rows of
    ``items`` that are equal count as one item.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict = {}
        for batch in batches:
            for row in range(batch.num_rows):
                block = batch.column("block")[row].as_py()
                if block not in blocks:
                    entries = batch.column("entries").slice(row, 1).flatten()
                    item, item_id, term, weight = entries.flatten()
                    items, first, of = np.unique(np.asarray(item), return_index=True, return_inverse=True)
                    terms = pc.unique(term)
                    weights = np.zeros((len(terms), len(items)))
                    weights[np.asarray(pc.index_in(term, value_set=terms)), of] = np.asarray(weight)
                    blocks[block] = terms, weights, items, item_id.take(pa.array(first)), _Best(len(items), k)
                terms, weights, *_, best = blocks[block]
                pack = {c: batch.column(c).slice(row, 1).flatten() for c in batch.schema.names if c not in ("block", "entries", "words")}
                pack["doc_ids"] = pc.fill_null(pack["doc_ids"], int(_NO_ID))
                _search_pack({c: v if c == "terms" else np.asarray(v) for c, v in pack.items()}, terms, weights, best)
        for _, _, items, item_ids, best in blocks.values():
            item, place = np.nonzero(best.scores > 0)
            ids = best.ids[item, place]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(items[item]), item_ids.take(pa.array(item)), pa.array(ids, mask=ids == _NO_ID),
                    pa.array(best.scores[item, place].astype(np.int64)),
                ],
                names=["item", "item_id", "doc_id", "score"],
            )

    asked = saved(_weighted_items(index, items), "items")
    id_type = items.schema["item_id"].dataType.simpleString()
    found = index.drop("dfs").crossJoin(asked).mapInArrow(score, f"item long, item_id {id_type}, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Index all documents in the shared folder and rank them for every benchmark item."""
    path = new_folder(spark, "search-index")
    build_index(spark.read.parquet(f"{source_dir}/documents.parquet"), path)
    return search(read_index(spark, path), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
