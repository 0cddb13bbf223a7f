"""Language identification with unigram models over a public piece vocabulary.

Each language has a probability for every piece of a fixed SentencePiece vocabulary. A word's
probability in a language is the sum over all ways to cut it into pieces, which the forward
algorithm gives in one pass; the model does not depend on one segmentation. The probabilities are
learned by expectation maximisation from a bounded sample of labelled documents.
"""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.llm.batches import with_text_results
from lumbung.llm.samples import held_out, labelled_sample

VOCABULARY = "piece_bpe_32k.model"
SAMPLE_ROWS = 1500
ROUNDS = 3
RESCALE = 16  # letters after which the sums of a forward pass are scaled
UNKNOWN = "und"
WORDS = re.compile(r"[^\W\d_]+")


def letter_words(text: str | None) -> list[str]:
    """Lower-case words of a text."""
    words = WORDS.findall((text or "").lower())
    if not "".join(words).isalpha():
        # Number signs such as a half or a circled two are no letters.
        words = ["".join(c if c.isalpha() else " " for c in w) for w in words]
        words = " ".join(words).split()
    return words


def read_pieces(vocabulary: str) -> list[str]:
    """Letters-only pieces of a SentencePiece model, in lower case."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=vocabulary)
    pieces = {model.id_to_piece(i).replace("▁", "").lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if p.isalpha())


class Lattice:
    """The ways to cut words into pieces; entry 0 stands for a single unknown letter."""

    def __init__(self, pieces: list[str]):
        self.index = {p: i + 1 for i, p in enumerate(pieces)}
        self.longest = max(map(len, pieces), default=1)

    def arcs(self, words: list[str]) -> Iterator[tuple[int, int, np.ndarray]]:
        """For words of one length: each begin, end and the pieces there, -1 for none."""
        size, find = len(words[0]), self.index.get
        for end in range(1, size + 1):
            for begin in range(max(0, end - self.longest), end):
                missing = 0 if end - begin == 1 else -1
                found = [find(w[begin:end], missing) for w in words]
                if max(found) >= 0:
                    yield begin, end, np.array(found)

    def forward(self, words: list[str], table: np.ndarray) -> np.ndarray:
        """Log-probabilities of ``words`` under each column of ``table``, whose last row is 0.

        Only the sums that a piece can still reach are held, and they are scaled every few letters,
        so words may have any length.
        """
        out = np.zeros((len(words), table.shape[1]))
        by_size = defaultdict(list)
        for i, word in enumerate(words):
            by_size[len(word)].append(i)
        held = max(self.longest, RESCALE) + 1
        for size, at in by_size.items():
            sums = np.zeros((min(size + 1, held), len(at), table.shape[1]))
            sums[0] = 1
            reached = 0
            for begin, end, found in self.arcs([words[i] for i in at]):
                if end > reached:
                    if reached and reached % RESCALE == 0:
                        top = sums[reached % held].copy()
                        out[at] += np.log(top)
                        sums /= top
                    sums[end % held] = 0
                    reached = end
                sums[end % held] += sums[begin % held] * table[found]
            out[at] += np.log(sums[size % held])
        return out

    def expected(self, words: Counter, weights: np.ndarray) -> np.ndarray:
        """Expected uses of each piece in ``words``, given the present probabilities."""
        counts = np.zeros(len(weights))
        logs = np.log(weights, out=np.full(len(weights), -np.inf), where=weights > 0)
        by_size = defaultdict(list)
        for word in words:
            by_size[len(word)].append(word)
        for size, group in by_size.items():
            arcs = list(self.arcs(group))
            ahead, behind = np.full((2, size + 1, len(group)), -np.inf)
            ahead[0] = behind[size] = 0
            for begin, end, found in arcs:
                ahead[end] = np.logaddexp(ahead[end], ahead[begin] + logs[found])
            for begin, end, found in reversed(arcs):
                behind[begin] = np.logaddexp(behind[begin], behind[end] + logs[found])
            times = np.array([words[w] for w in group])
            for begin, end, found in arcs:
                share = np.exp(ahead[begin] + logs[found] + behind[end] - ahead[size])
                np.add.at(counts, found, share * times)
        return counts


class LanguageModel:
    """Piece probabilities of each language; ``table`` has a column per language."""

    def __init__(self, pieces: list[str], languages: list[str], table: np.ndarray):
        self.lattice, self.languages, self.table = Lattice(pieces), languages, table

    @classmethod
    def learned(cls, docs: DataFrame, vocabulary: str, rows: int = SAMPLE_ROWS) -> LanguageModel:
        """Learn from at most ``rows`` documents per language; see `labelled_sample`."""
        pieces = read_pieces(vocabulary)
        lattice = Lattice(pieces)

        def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            words: dict[str, Counter] = defaultdict(Counter)
            for batch in batches:
                for text, label in zip(*(c.to_pylist() for c in batch.columns)):
                    words[label].update(letter_words(text))
            for label, found in words.items():
                sizes = np.array([1, *map(len, pieces), 0])
                weights = np.where(sizes > 0, 0.02 ** np.sqrt(sizes), 0.0)
                for _ in range(ROUNDS):
                    uses = lattice.expected(found, weights)
                    weights = (uses + 1e-3) / (uses + 1e-3)[:-1].sum()
                    weights[-1] = 0
                used = np.flatnonzero(uses[:-1] > 1e-6)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([label] * len(used)), pa.array(used), pa.array(uses[used])],
                    names=["label", "piece", "uses"],
                )

        sample = labelled_sample(docs, docs, "lang", rows)
        found = sample.repartition("label").mapInArrow(counts, "label string, piece long, uses double")
        # At most one row for each language and piece of the vocabulary.
        uses = found.groupBy("label", "piece").agg(F.sum("uses").alias("uses")).toPandas()
        languages = sorted(set(uses["label"]))
        table = np.zeros((len(pieces) + 2, len(languages)))
        table[uses["piece"], [languages.index(x) for x in uses["label"]]] = uses["uses"]
        table[:-1] += 0.05
        return cls(pieces, languages, np.vstack([table[:-1] / table[:-1].sum(axis=0), table[-1:]]))

    def predictor(self):
        """A function from texts to their languages and the probability of each."""
        places: dict[str, int] = {}
        scores = np.zeros((0, len(self.languages)))

        def predict(texts: list) -> dict:
            nonlocal scores
            if len(places) > 600_000:
                places.clear()
                scores = scores[:0]
            words = [letter_words(t) for t in texts]
            new = list({w for ws in words for w in ws if w not in places})
            if new and self.languages:
                places.update(zip(new, range(len(scores), len(scores) + len(new))))
                scores = np.concatenate([scores, self.lattice.forward(new, self.table)])
            names, sure = [], []
            for ws in words:
                if not ws or not self.languages:
                    names.append(UNKNOWN)
                    sure.append(0.0)
                    continue
                total = scores[np.fromiter(map(places.__getitem__, ws), np.int64, len(ws))].sum(axis=0)
                best = int(total.argmax())
                names.append(self.languages[best])
                sure.append(float(1 / np.exp(total - total[best]).sum()))
            return {"lang_pred": names, "score": sure}

        return predict


def with_languages(docs: DataFrame, model: LanguageModel, keep=("doc_id",), text: str = "text") -> DataFrame:
    """``keep`` with ``lang_pred`` and ``score``; a null text or one without letters is "und"."""
    return with_text_results(docs, model.predictor, "lang_pred string, score double", keep, text)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document, and whether it was kept from learning."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = LanguageModel.learned(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return with_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
