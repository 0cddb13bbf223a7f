"""Remove passages that occur earlier in the corpus, byte for byte.

Every string of ``LENGTH`` bytes that also starts earlier, in a document with a smaller id or
further ahead in the same one, is cut, overlaps included. Strings are judged on the texts as they
come in.

A suffix index of the whole corpus would not fit any machine, so the texts are first dealt into
parts that can be indexed on their own. Each string has an anchor, the run of ``GRAM`` bytes in
it with the least hash; equal strings have equal anchors. Consecutive strings with one anchor form
a stretch. A stretch that has occurred before is cut whole. Different stretches around one anchor
may share some strings: these stretches are indexed, by the wider runs around the anchor that
they share, so a common phrase does not bring unlike texts together. Each task builds
Burrows-Wheeler transforms of shards of its stretches and merges them by iterative interleave
refinement: round after round, the order of all suffixes by their first k bytes follows from that
by their first k - 1, without sorting suffixes again. Suffixes that are still together after
``LENGTH`` rounds begin with the same string, and all but the earliest are cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lumbung.llm.shingles import encoded, mix, powers, slices
from lumbung.llm.storage import saved
from lumbung.operators.keys import assign_surrogate_keys, nulls_last

LENGTH = 100
GRAM = 24
SHARD_BYTES = 1 << 14
PART_BYTES = 1 << 17
WIDER = (LENGTH - GRAM) // 2  # a string has so many bytes on one side of its anchor at least

# A stretch's place packs its start, its number of strings, its anchor's offset and a flag.
_STRINGS, _OFFSET, _SEEN = 1 << 9, 1 << 1, 1
_START = _STRINGS << 8


def stretches(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Anchor, content hash, text index and place of all stretches of some texts."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    size = len(data)
    if size < LENGTH:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64))
    up, down = powers(size + 1)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:size], out=sums[1:])
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * down[: size - GRAM + 1])

    # The least hash among the grams of each string; its low bits give way to the position.
    bits = np.uint64(max(20, size.bit_length()))
    least = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    width, wanted = 1, LENGTH - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step

    lengths = np.array([len(t) for t in texts])
    ends = np.cumsum(lengths)
    valid = np.ones(len(least) + 1, bool)
    for end in ends[:-1]:  # strings do not cross from one text to the next
        valid[max(0, end - LENGTH + 1) : end] = False
    starts = np.flatnonzero(valid[:-1])
    anchors = (least[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)
    at = np.flatnonzero(new)
    number = np.diff(at, append=len(starts))
    begin, anchor = starts[at], anchors[at]
    content = mix((sums[begin + number - 1 + LENGTH] - sums[begin]) * down[begin] + number.astype(np.uint64))
    owner = np.searchsorted(ends, begin, "right")
    place = (begin - (ends - lengths)[owner]) * _START + number * _STRINGS + (anchor - begin) * _OFFSET
    return grams[anchor].view(np.int64), content.view(np.int64), owner, place


def _stretch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All stretches; those that a batch holds twice are flagged but for the earliest one."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        texts = [encoded(t) for t in batch.column(1).to_pylist()]
        found = [(a, c, ids[i + o], p) for i, j in slices(texts) for a, c, o, p in [stretches(texts[i:j])]]
        if not found:
            continue
        anchor, content, doc, place = map(np.concatenate, zip(*found))
        order = np.lexsort((place, doc, content))
        again = np.zeros(len(order), bool)
        again[order[1:]] = content[order[1:]] == content[order[:-1]]
        # Flagged stretches need no partner, so they are spread by a hash of their place.
        anchor = np.where(again, mix((place + doc * 31).view(np.uint64)).view(np.int64), anchor)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (anchor, content, doc, place + again)], names=["anchor", "content", "doc", "place"]
        )


def _indexed_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The strings of open stretches, once for each side of the anchor, keyed by the wider run."""
    for batch in batches:
        out: list[tuple] = []
        for doc, text, places in zip(*(c.to_pylist() for c in batch.columns)):
            data = encoded(text)
            for place in places:
                start, number, anchor = place // _START, place % _START // _STRINGS, place % _STRINGS // _OFFSET
                anchor += start
                for first, last, run in (
                    (max(start, anchor - WIDER), start + number - 1, data[anchor : anchor + GRAM + WIDER]),
                    (start, min(start + number - 1, anchor - WIDER), data[max(0, anchor - WIDER) : anchor + GRAM]),
                ):
                    if first <= last:
                        key = hashlib.blake2b(run, digest_size=8).digest()
                        out.append((int.from_bytes(key, "little", signed=True), doc, first, data[first : last + LENGTH]))
        if out:
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "doc", "start", "bytes"])


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Places of all suffixes in order, by doubling the length of the sorted prefixes.

    Zeros end strings; each counts as a symbol of its own, the earlier the smaller.
    """
    size, ends = len(symbols), symbols == 0
    rank = np.where(ends, np.cumsum(ends), symbols.astype(np.int64) + ends.sum())
    step = 1
    while True:
        following = np.zeros(size, np.int64)
        following[:-step] = rank[step:]
        pair = rank * (size + 300) + following
        order = np.argsort(pair, kind="stable")
        new = np.ones(size, np.int64)
        new[1:] = pair[order[1:]] != pair[order[:-1]]
        rank[order] = np.cumsum(new)
        step *= 2
        if rank[order[-1]] == size or step >= size:
            return order


def equal_prefixes(shards: list[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge the Burrows-Wheeler transforms of shards for ``length`` rounds.

    Returns all places (in the shards laid end to end) in the order of their suffixes' first
    ``length`` symbols, and for each the number of its group of equal ones. The interleave says
    which shard each suffix is from; a round moves every suffix to the one that begins a symbol
    earlier. A suffix that reaches the end of its string is alone.
    """
    orders = [suffix_order(s) for s in shards]
    transform = np.concatenate([s[o - 1] for s, o in zip(shards, orders)])
    number = np.arange(len(shards), dtype=np.min_scalar_type(len(shards)))
    strings = np.repeat(number, [(s == 0).sum() for s in shards])
    interleave = np.repeat(number, [len(s) for s in shards])
    group = np.zeros(len(transform), np.int32)
    before = np.empty_like(transform)
    for _ in range(length):
        before[np.argsort(interleave, kind="stable")] = transform
        moved = np.argsort(before, kind="stable")[len(strings) :]
        symbol, old = before[moved], group[moved]
        new = np.ones(len(transform), bool)
        new[len(strings) + 1 :] = (symbol[1:] != symbol[:-1]) | (old[1:] != old[:-1])
        interleave = np.concatenate([strings, interleave[moved]])
        group = np.cumsum(new, dtype=np.int32)
        if group[-1] == len(group):
            break
    offsets = np.cumsum([0] + [len(s) for s in shards[:-1]])
    places = np.empty(len(transform), np.int64)
    places[np.argsort(interleave, kind="stable")] = np.concatenate([o + i for o, i in zip(orders, offsets)])
    return places, group


def repeated_starts(docs: np.ndarray, starts: np.ndarray, strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Document and start of each run of ``LENGTH`` bytes that the strings also hold earlier."""
    shards = []
    for i, j in slices(strings, SHARD_BYTES):
        # No byte of UTF-8 is 255, so one more fits.
        data = np.frombuffer(b"\0".join(strings[i:j]) + b"\0", np.uint8) + np.uint8(1)
        data[np.cumsum([len(x) + 1 for x in strings[i:j]]) - 1] = 0
        shards.append(data)
    places, group = equal_prefixes(shards, LENGTH)
    shared = np.flatnonzero((np.diff(group, prepend=-1) == 0) | (np.diff(group, append=-1) == 0))
    places, group = places[shared], group[shared]
    limits = np.cumsum([len(x) + 1 for x in strings])
    owner = np.searchsorted(limits, places, "right")
    at = starts[owner] + places - (limits[owner] - np.array([len(x) + 1 for x in strings])[owner])
    order = np.lexsort((at, docs[owner], group))
    group, doc, at = group[order], docs[owner][order], at[order]
    head = np.flatnonzero(np.diff(group, prepend=-1))
    first = np.repeat(head, np.diff(head, append=len(group)))
    later = (doc != doc[first]) | (at != at[first])
    return doc[later], at[later]


def _repeated_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index the stretches of keys that several have; rows come in the order of keys and places."""
    kept: dict[bytes, tuple[int, int]] = {}  # the earliest place of each string of the present key
    part: list[tuple[int, int, bytes]] = []
    copies: list[tuple[int, int, int]] = []
    size, present = 0, None

    def close() -> None:
        nonlocal size
        if len(kept) > 1:
            part.extend((*place, string) for string, place in kept.items())
            size += sum(map(len, kept))
        kept.clear()

    def index() -> pa.RecordBatch:
        nonlocal size
        spans = [np.array(copies, np.int64).reshape(-1, 3)]
        if part:
            docs, starts, strings = zip(*part)
            doc, at = repeated_starts(np.array(docs), np.array(starts), list(strings))
            order = np.lexsort((at, doc))
            doc, at = doc[order], at[order]
            new = np.ones(len(doc), bool)
            new[1:] = (doc[1:] != doc[:-1]) | (at[1:] > at[:-1] + 1)
            head = np.flatnonzero(new)
            last = np.append(head[1:], len(doc)) - 1 if len(head) else head
            spans.append(np.column_stack([doc[head], at[head], at[last] + LENGTH]))
        size = 0
        part.clear()
        copies.clear()
        return pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(spans).T], names=["doc", "begin", "end"])

    for batch in batches:
        for key, doc, start, string in zip(*(c.to_pylist() for c in batch.columns)):
            if key != present:
                close()
                present = key
                if size >= PART_BYTES:
                    yield index()
            if kept.setdefault(string, (doc, start)) != (doc, start):
                copies.append((doc, start, start + len(string)))
    close()
    yield index()


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc``, ``begin`` and ``end`` of spans to cut from the texts of ``docs`` (doc, text).

    ``doc`` is a number that no two rows share. Spans of one document may overlap.
    """
    rows = docs.mapInArrow(_stretch_rows, "anchor long, content long, doc long, place long")
    around = Window.partitionBy("anchor")
    again = F.lag("content").over(around.orderBy("content", "doc", "place")).eqNullSafe(F.col("content"))
    found = rows.select(
        "doc",
        "place",
        (again | (F.col("place") % 2 == _SEEN)).alias("cut"),
        (F.min("content").over(around) != F.max("content").over(around)).alias("open"),
    )
    found = saved(found.where("cut or open"), "stretches")
    start, number = F.expr(f"place div {_START}"), F.expr(f"place % {_START} div {_STRINGS}")
    whole = found.where("cut").select("doc", start.alias("begin"), (start + number + (LENGTH - 1)).alias("end"))

    places = found.where("not cut").groupBy("doc").agg(F.collect_list("place").alias("places"))
    parts = docs.join(places, "doc").select("doc", "text", "places")
    parts = parts.mapInArrow(_indexed_parts, "key long, doc long, start long, bytes binary")
    parts = parts.repartition("key").sortWithinPartitions("key", "doc", "start")
    return whole.union(parts.mapInArrow(_repeated_spans, "doc long, begin long, end long"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            data, kept, end, number = encoded(text), [], 0, 0
            for span in sorted((s["begin"], s["end"]) for s in spans or ()):
                if span[0] > end or not number:
                    kept.append(data[end : span[0]])
                    number += 1
                end = max(end, span[1])
            left = b"".join([*kept, data[end:]])
            rows.append((len(data), len(data) - len(left), number, left))
        types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["row", *RESULTS])


RESULTS = ("n_bytes", "n_removed", "n_spans", "kept")


def without_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """The columns of ``docs`` but the text, with n_bytes, n_removed, n_spans and ``kept``.

    ``kept`` holds the bytes left over; `as_text` makes a string of them. Null texts count as
    empty. Rows with null or repeated ids are compared like all others, in the order of their
    ids, null last, then texts. Columns that have the name of a result are replaced.
    """
    docs = docs.drop(*RESULTS)
    unclear = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null")
    if unclear.isEmpty():
        docs = docs.withColumn("__doc", F.col("doc_id").cast("long"))
    else:
        docs = saved(assign_surrogate_keys(docs, "__doc", nulls_last("doc_id", text)), "numbered")
    texts = docs.select(F.col("__doc").alias("doc"), F.col(text).alias("text")).where("doc is not null")
    spans = repeated_spans(texts).groupBy("doc").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    others = [c for c in docs.columns if c not in ("__doc", text)]
    rows = docs.select(F.col("__doc").alias("doc"), F.struct(*others).alias("row")).where("doc is not null")
    # The texts are dealt out by document once, for the index and for the cuts.
    joined = texts.join(rows.join(spans, "doc", "left"), "doc").select("row", "text", "spans")
    schema = StructType([joined.schema["row"], *StructType.fromDDL("n_bytes long, n_removed long, n_spans long, kept binary")])
    return joined.mapInArrow(_cut, schema).select("row.*", *RESULTS)


def as_text(kept: str = "kept") -> Column:
    """The bytes left over as a string, without the rest of a character that a cut went through."""
    return F.replace(F.make_valid_utf8(F.col(kept).cast("string")), F.lit("\ufffd"), F.lit(""))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document, as a checksum, and how much was cut in how many spans."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
