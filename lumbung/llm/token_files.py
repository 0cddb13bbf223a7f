"""Tokenised text in files that give access to any single token.

A text is encoded with a public byte-level BPE vocabulary, and the ids of all texts form one long
sequence in ascending doc_id order. Token files are Parquet folders whose rows are segments of
that sequence. A segment keeps its ids as directly addressable codes: the low eight bits of every
id lie in the first level; a bitmap says which ids go on, and their next eight bits lie in the
second level, and so on. A directory holds the number of set bits before each block of the
bitmap, so the place of an id in the next level takes one lookup and one popcount. Any token is
read from a few bytes without decoding those around it.

Spark writes the files, so a task that fails leaves nothing behind and any store will do.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumbung.llm.batches import Memo
from lumbung.llm.storage import new_folder

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
SEGMENT_TOKENS = 1 << 19
BLOCK_BYTES = 64
WORDS = 1_000_000  # distinct words a task remembers
SLICE_BYTES = 8 << 20  # texts encoded together

SEGMENTS = (
    "part int, segment int, part_start long, doc_ids array<bigint>, ends array<bigint>,"
    " levels array<struct<codes: binary, more: binary, ranks: binary>>"
)
_LEVEL = pa.struct([("codes", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])


def pack(ids: np.ndarray) -> list[dict[str, bytes]]:
    """Levels of eight-bit codes with continuation bitmaps and rank directories."""
    levels = []
    while True:
        more = ids > 0xFF
        bitmap = np.packbits(more, bitorder="little")
        ones = np.add.reduceat(
            np.bitwise_count(bitmap), np.arange(0, len(bitmap), BLOCK_BYTES), dtype=np.uint32
        ) if len(bitmap) else np.zeros(0, np.uint32)
        levels.append(
            {
                "codes": ids.astype(np.uint8).tobytes(),
                "more": bitmap.tobytes(),
                "ranks": (np.cumsum(ones, dtype=np.uint32) - ones).astype("<u4").tobytes(),
            }
        )
        if not more.any():
            return levels
        ids = ids[more] >> 8


def unpack(levels: Sequence[dict[str, bytes]]) -> np.ndarray:
    """All ids of a segment, from the last level to the first."""
    ids = np.zeros(0, np.uint32)
    for level in reversed(levels):
        codes = np.frombuffer(level["codes"], np.uint8).astype(np.uint32)
        more = np.unpackbits(
            np.frombuffer(level["more"], np.uint8), count=len(codes), bitorder="little"
        ).astype(bool)
        codes[more] |= ids << 8
        ids = codes
    return ids


def token_at(levels: Sequence[dict[str, bytes]], at: int) -> int:
    """One id of a segment."""
    value = 0
    for depth, level in enumerate(levels):
        value |= level["codes"][at] << (8 * depth)
        more, byte, bit = level["more"], at >> 3, at & 7
        if not more[byte] >> bit & 1:
            return value
        block = byte // BLOCK_BYTES
        rank = int.from_bytes(level["ranks"][4 * block : 4 * block + 4], "little")
        before = int.from_bytes(more[block * BLOCK_BYTES : byte], "little").bit_count()
        at = rank + before + (more[byte] & ((1 << bit) - 1)).bit_count()
    return value


def _raw(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class Encoder:
    """Ids of texts under a byte-level BPE vocabulary; each distinct word is encoded once.

    The vocabulary's split pattern always cuts before a single space between two characters
    that are not white space, so the text is cut there and the parts are encoded on their own.
    """

    CUT = re.compile(r"(?<=\S) (?=\S)")
    RARE_SPACES = re.compile("[\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
    RUNS = ("  ", " \n", "\n ", " \t", "\t ", " \r", "\r ")
    MARKS = ".,;:!?"

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.model = self.tokenizer.model
        # The letters that byte-level vocabularies write for bytes: printable ones for
        # themselves, the others from U+0100 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        self.letters = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
        self.words: dict[str, bytes] = {}  # four bytes for each id
        self.marks = Memo(lambda marks: _raw(self.tokenizer.encode(marks, add_special_tokens=False).ids))

    def learn(self, words: list[str]) -> None:
        """Encode words that are not known yet, each with the space before it if there is one.

        The split pattern keeps letters together and cuts them from marks that follow, so words of
        letters go straight to the vocabulary's model.
        """
        stems = [w.rstrip(self.MARKS) for w in words]
        plain = [s.removeprefix(" ").isalpha() for s in stems]
        new = [s for s in dict.fromkeys(compress(stems, plain)) if s not in self.words]
        written = "\n".join(new).encode().decode("latin-1").translate(self.letters)
        tokenize = self.model.tokenize
        for stem, letters in zip(new, written.split(self.letters[10])):
            self.words[stem] = _raw([t.id for t in tokenize(letters)])
        others = [w for w, p in zip(words, plain) if not p]
        encoded = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        self.words.update((w, _raw(e.ids)) for w, e in zip(others, encoded))
        for word, stem in zip(compress(words, plain), compress(stems, plain)):
            if word != stem:
                self.words[word] = self.words[stem] + self.marks[word[len(stem) :]]

    def known(self, words: list[str]) -> list[bytes]:
        """Ids of each word; all are forgotten first when the task remembers too many."""
        if len(self.words) > WORDS:
            self.words.clear()
        found = list(map(self.words.get, words))
        if None in found:
            self.learn(list({w for w, ids in zip(words, found) if ids is None}))
            found = list(map(self.words.__getitem__, words))
        return found

    def parts(self, texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """The texts cut at single spaces, and where each of them stands in ``texts``."""
        plain, awkward = [], []
        for i, text in enumerate(texts.to_pylist()):
            odd = text[:1] == " " or text[-1:] == " " or any(r in text for r in self.RUNS)
            (awkward if odd or self.RARE_SPACES.search(text) else plain).append((i, text))
        order = np.array([i for i, _ in plain + awkward], np.int64)
        cut = pc.split_pattern(texts.take(order[: len(plain)]), " ")
        kind = pa.list_(pa.string())
        return order, pa.concat_arrays(
            [cut.cast(kind), pa.array([self.CUT.split(t) for _, t in awkward], kind)]
        )

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text. Words are looked up once for all the texts, then copied into place."""
        order, parts = self.parts(texts)
        ends = np.diff(parts.offsets.to_numpy()).cumsum()
        words = parts.flatten()
        first = np.zeros(len(words), bool)
        first[np.append(0, ends[:-1])] = True
        later = words.filter(pa.array(~first)).dictionary_encode()
        listed = [f" {w}" for w in later.dictionary.to_pylist()]
        places = np.empty(len(words), np.int64)
        places[~first] = later.indices.to_numpy()
        places[first] = len(listed) + np.arange(len(ends))
        known = self.known(listed + words.filter(pa.array(first)).to_pylist())

        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        ids = np.frombuffer(b"".join(known), np.uint32)
        n = sizes[places]
        stops = n.cumsum()
        ids = ids[np.repeat((sizes.cumsum() - sizes)[places] - stops + n, n) + np.arange(n.sum())]
        found = np.split(ids, stops[ends - 1][:-1])
        return [found[i] for i in np.argsort(order)]


def write_token_files(
    docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID, text: str = "text"
) -> None:
    """Encode every text of ``docs``, append ``end_id`` and write the segments to ``path``.

    Null texts count as empty and give the end id alone. Null ids come first; rows that share
    an id follow each other. An empty table gives an empty folder.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = Encoder(vocabulary), TaskContext.get().partitionId()
        end = np.array([end_id], np.uint32)
        number = start = size = 0
        doc_ids: list = []
        counts: list[int] = []
        arrays: list[np.ndarray] = []

        def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, np.ndarray]]:
            for batch in batches:
                texts = pc.fill_null(batch.column(1), "")
                lengths = pc.binary_length(texts).to_numpy().cumsum()
                cuts = np.flatnonzero(np.diff(lengths // SLICE_BYTES, append=-1)) + 1
                for a, b in zip([0, *cuts[:-1]], cuts):
                    yield from zip(batch.column(0)[a:b].to_pylist(), encode(texts[a:b]))

        def flush() -> pa.RecordBatch:
            nonlocal number, start, size
            columns = [
                pa.array([part], pa.int32()),
                pa.array([number], pa.int32()),
                pa.array([start], pa.int64()),
                pa.array([doc_ids], pa.list_(pa.int64())),
                pa.array([np.cumsum(counts)], pa.list_(pa.int64())),
                pa.array([pack(np.concatenate(arrays))], pa.list_(_LEVEL)),
            ]
            number, start, size = number + 1, start + size, 0
            for kept in (doc_ids, counts, arrays):
                kept.clear()
            return pa.RecordBatch.from_arrays(
                columns, names=["part", "segment", "part_start", "doc_ids", "ends", "levels"]
            )

        for doc_id, ids in encoded(batches):
            doc_ids.append(doc_id)
            counts.append(len(ids) + 1)
            arrays += [ids, end]
            size += counts[-1]
            if size >= SEGMENT_TOKENS:
                yield flush()
        if doc_ids:
            yield flush()

    ordered = docs.select("doc_id", text).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(segments, SEGMENTS).write.option("compression", "zstd").parquet(path)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments under ``path`` with ``start``, the number of tokens before each."""
    rows = spark.read.schema(SEGMENTS).parquet(path)
    last = F.element_at("ends", -1)
    # One row for each file part.
    parts = rows.groupBy("part").agg(F.max(F.col("part_start") + last).alias("__n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    return (
        rows.join(F.broadcast(parts), "part")
        .withColumn("start", F.col("__before") + F.col("part_start"))
        .drop("__before", "part_start")
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the token files: its start, its number of tokens and their checksum."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, ends = unpack(row["levels"]).astype("<u4"), row["ends"]
                starts = [0, *ends[:-1]]
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(np.array(starts, np.int64) + row["start"]),
                        pa.array(np.diff(ends, prepend=0).astype(np.int64)),
                        pa.array(sums, pa.int64()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return read_segments(spark, path).select("doc_ids", "ends", "levels", "start").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def read_tokens(spark: SparkSession, path: str, positions: Sequence[int]) -> DataFrame:
    """The ids at the given positions of the whole sequence, read without decoding segments."""
    wanted = sorted(set(positions))

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                here = [p for p in wanted if row["start"] <= p < row["start"] + row["ends"][-1]]
                ids = [token_at(row["levels"], p - row["start"]) for p in here]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(here, pa.int64()), pa.array(ids, pa.int32())], names=["position", "id"]
                )

    return read_segments(spark, path).select("ends", "levels", "start").mapInArrow(
        tokens, "position long, id int"
    )


def tokenized_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token files in the shared folder and read them back."""
    path = new_folder(spark, "token-files")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return read_documents(spark, path)
