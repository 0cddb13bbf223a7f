"""SentencePiece encoding and decoding with a weighted finite-state transducer.

The transducer is compiled from a SentencePiece BPE model and composed with each word. Its arcs
read what the normaliser makes of the text (spaces become the word mark, one is put in front) and
write pieces, or the bytes of a letter that no piece has. An arc costs nothing if the model's
merges would leave its piece and the one before side by side, and is impossible otherwise. Under
these weights exactly one path is free, the segmentation that the merges themselves produce, and
it is the shortest path in the tropical semiring.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lumbung.llm.batches import Memo, with_text_results

MODEL = "piece_bpe_32k.model"
MARK = "▁"
PAIRS = 1_000_000
PREFIXES = 400_000
SHORT = 64
TOKENS = "n_tokens long, token_ids array<int>, decoded string"


class PieceTransducer:
    """Encodes texts to piece ids and back. ``pieces`` maps each piece to its id and score."""

    # Pieces never go from another letter to the word mark, so the text is cut there.
    WORDS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int]):
        self.ids = {p: i for p, (i, _) in pieces.items()}
        self.scores = {p: s for p, (_, s) in pieces.items()}
        self.byte_ids = byte_ids
        self.longest = max(map(len, pieces), default=1)
        self.table = {i: p.replace(MARK, " ").encode() for p, (i, _) in pieces.items()}
        self.table.update({i: bytes([b]) for b, i in enumerate(byte_ids)})
        self.neighbours: dict[tuple[str, str], bool] = {}
        self.ends: dict[str, str] = {}
        self.words = Memo(self.encode_word)

    @classmethod
    def compiled(cls, model_file: str) -> PieceTransducer:
        """Read the pieces of a SentencePiece BPE model with byte fallback."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        usual = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        pieces = {model.id_to_piece(i): (i, model.get_score(i)) for i in usual}
        if any(MARK in p.lstrip(MARK) for p in pieces):
            raise ValueError(f"{model_file} has pieces that span words")
        return cls(pieces, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

    def merged(self, text: str) -> list[str]:
        """Pieces of a short string by repeated merges of the best pair, leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            pairs = [(-self.scores[p], i) for i, p in enumerate(map(str.__add__, parts, parts[1:])) if p in self.scores]
            if not pairs:
                break
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def free(self, before: str, piece: str) -> bool:
        """Whether the merges leave two pieces side by side."""
        key = (before, piece)
        found = self.neighbours.get(key)
        if found is None:
            if len(self.neighbours) >= PAIRS:
                self.neighbours.clear()
            found = self.neighbours[key] = self.merged(before + piece) == [before, piece]
        return found

    def last(self, word: str) -> str:
        """The last piece of the free path through a short word.

        Paths are kept by prefix, since words share many; of the pieces that end the word only
        one has a free path before it.
        """
        found = self.ends.get(word)
        if found is None:
            size = len(word)
            for begin in range(max(0, size - self.longest), size):
                piece = word[begin:]
                if piece in self.ids or begin == size - 1:
                    if not begin or self.free(self.last(word[:begin]), piece):
                        break
            if len(self.ends) >= PREFIXES:
                self.ends.clear()
            found = self.ends[word] = piece
        return found

    def path(self, word: str) -> list[str]:
        """The free path: pieces, and single letters that no piece has."""
        out: list[str] = []
        if len(word) <= SHORT:
            while word:
                out.append(self.last(word))
                word = word[: -len(out[-1])]
            return out[::-1]
        ends = [""]  # the last piece of the path to each place
        for end in range(1, len(word) + 1):
            for begin in range(max(0, end - self.longest), end):
                piece = word[begin:end]
                if (piece in self.ids or begin == end - 1) and (not begin or self.free(ends[begin], piece)):
                    break
            ends.append(piece)
        place = len(word)
        while place:
            out.append(ends[place])
            place -= len(ends[place])
        return out[::-1]

    def encode_word(self, word: str) -> tuple[int, ...]:
        if word in self.ids:
            return (self.ids[word],)
        out: list[int] = []
        for piece in self.path(word):
            if piece in self.ids:
                out.append(self.ids[piece])
            else:
                out.extend(self.byte_ids[b] for b in piece.encode("utf-8", "replace"))
        return tuple(out)

    def encode(self, text: str | None) -> list[int]:
        """Ids of a text; none for a null or empty one."""
        if not text:
            return []
        if "  " in text or MARK in text or text[0] == " " or text[-1] == " ":
            words = self.WORDS.findall(MARK + text.replace(" ", MARK))
        else:
            words = [MARK + w for w in text.split(" ")]
        return list(chain.from_iterable(map(self.words.__getitem__, words)))

    def decode(self, ids: list[int]) -> str:
        """The text of ids made by `encode`."""
        return b"".join(map(self.table.__getitem__, ids)).decode("utf-8", "replace")[1:]


def with_pieces(docs: DataFrame, model_file: str, keep=("doc_id",), text: str = "text") -> DataFrame:
    """``keep`` with the number and ids of each text's pieces, and the text decoded from them.

    Null and empty texts have no ids and decode to an empty text. The word mark itself decodes
    to a space, as in SentencePiece.
    """

    def make():
        transducer = PieceTransducer.compiled(model_file)

        def encode(texts: list) -> dict:
            ids = [transducer.encode(t) for t in texts]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter(chain.from_iterable(ids), np.int32, int(sizes.sum()))
            return {
                "n_tokens": sizes,
                "token_ids": pa.ListArray.from_arrays(
                    pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)), pa.array(flat)
                ),
                "decoded": [transducer.decode(i) for i in ids],
            }

        return encode

    return with_text_results(docs, make, TOKENS, keep, text)


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return with_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
