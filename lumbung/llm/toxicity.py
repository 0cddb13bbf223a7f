"""Toxicity scores from a lexicon that also catches misspelled terms.

The lexicon holds terms that are common in toxic documents of a bounded labelled sample and rare
in clean ones, as stems that may take any ending. Words are run through the product
of the lexicon's trie and a Levenshtein automaton, built as far as words reach it, so every term
within one edit is found in one pass over a word's letters. Ordinary spellings that happen to lie
one edit from a term are learned from the clean documents and do not count as misspelled.

Each hit counts by how it was found and by its context: a term in quotation marks, or near
words that report speech, is weighed apart from one used against someone. The weights are those
of a logistic regression on the sample, in which every toxic document also stands with its terms
misspelled, so disguises that no labelled text has used count too.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.llm.batches import Memo, with_text_results
from lumbung.llm.samples import held_out, labelled_sample
from lumbung.llm.storage import saved

SAMPLE_ROWS = 4000
THRESHOLD = 0.3
SHORTEST, STEP = 4, 12
FUZZY_LENGTH = 5  # shorter terms must match exactly
CHANCE = 1e-8  # of a term that is no mark of toxicity
WINDOW = 6
QUOTES = frozenset("\"'“”„«»‘’`")
# Words that report or discuss a term rather than use it.
REPORTING = frozenset("said says wrote quoted quote called word term phrase slur sagte dit dijo".split())


def parts(text: str) -> list[tuple[int, int]]:
    """Where the words of a text without white space begin and end, split at punctuation and symbols."""
    if text.isalnum():
        return [(0, len(text))]
    marks = [-1, *(i for i, c in enumerate(text) if unicodedata.category(c)[0] in "PS"), len(text)]
    return [(a + 1, b) for a, b in zip(marks, marks[1:]) if b - a > 1]


def spelled(text: str, found: Callable[[str], object]) -> list[tuple[int, int, object]]:
    """Begin, end and result of the words in a text without white space for which ``found`` has one.

    A mark may also stand for a letter, so two neighbours with a single mark between them are
    looked up as one word if neither has a result of its own.
    """
    words = parts(text)
    own = [found(text[a:b]) for a, b in words]
    out = [(a, b, x) for (a, b), x in zip(words, own) if x]
    free = 0
    for i in range(len(words) - 1):
        (a, b), (c, d) = words[i : i + 2]
        if i >= free and c == b + 1 and not own[i] and not own[i + 1] and (x := found(text[a:d])):
            out.append((a, d, x))
            free = i + 2
    return out


class Lexicon:
    """Terms as an automaton: state sets of (trie node, edits), determinised when first reached.

    A term that ends with ``*`` is a stem and matches words that begin with it. The spellings in
    ``ordinary``, words or beginnings of words, do not count as misspelled terms.
    """

    def __init__(self, terms: list[str], fuzzy: bool = True, ordinary: Iterable[str] = ()):
        self.nodes: list[dict[str, int]] = [{}]
        self.final: dict[int, tuple[str, bool]] = {}
        for term in terms:
            node = 0
            for letter in term.removesuffix("*"):
                if letter not in self.nodes[node]:
                    self.nodes[node][letter] = len(self.nodes)
                    self.nodes.append({})
                node = self.nodes[node][letter]
            self.final[node] = (term, term.endswith("*"))
        self.edits = int(fuzzy)
        self.ordinary = frozenset(ordinary)
        self.steps: dict[tuple[frozenset, str], tuple] = {}
        self.begin = self._closed({(0, 0)})

    def _closed(self, states: set[tuple[int, int]]) -> frozenset:
        """Add the states reached by leaving out a letter of a term."""
        skipped = {(n, e + 1) for node, e in states if e < self.edits for n in self.nodes[node].values()}
        return frozenset(states | skipped)

    def _step(self, states: frozenset, letter: str) -> frozenset:
        after = set()
        for node, edits in states:
            if letter in self.nodes[node]:
                after.add((self.nodes[node][letter], edits))
            if edits < self.edits:
                after.add((node, edits + 1))
                after.update((n, edits + 1) for n in self.nodes[node].values())
        return self._closed(after)

    def _best(self, states: frozenset, ended: bool) -> tuple[int, str] | None:
        found = [
            (edits, self.final[node][0])
            for node, edits in states
            if node in self.final
            and (ended or self.final[node][1])
            and (not edits or len(self.final[node][0].rstrip("*")) >= FUZZY_LENGTH)
        ]
        return min(found, default=None)

    def hits(self, word: str) -> Iterator[tuple[int, str, str]]:
        """Edits, term and spelling of the closest match of every beginning of a word."""
        states = self.begin
        for i, letter in enumerate(word, 1):
            key = (states, letter)
            step = self.steps.get(key)
            if step is None:
                if len(self.steps) > 200_000:
                    self.steps.clear()
                after = self._step(states, letter)
                step = self.steps[key] = after, self._best(after, False), self._best(after, True)
            states, stem, whole = step
            if not states:
                return
            hit = whole if i == len(word) else stem
            if hit and not (hit[0] and word[:i] in self.ordinary):
                yield *hit, word[:i]

    def find(self, word: str) -> tuple[int, str] | None:
        """The edits and the term of the closest match of a word, or None."""
        best = min(self.hits(word), default=None)
        return best and best[:2]


def _beginnings(words: DataFrame, shortest: int, longest: int, least: float) -> DataFrame:
    """Beginnings of words, of ``shortest`` to ``longest`` letters, that toxic documents use often.

    ``toxic`` and ``clean`` count the distinct words before them. ``several`` tells whether more
    than one word begins so; otherwise all longer beginnings have the same counts.
    """
    lengths = F.sequence(F.lit(shortest), F.least(F.char_length("word"), F.lit(longest)))
    begin = F.explode(F.transform(lengths, lambda n: F.substring("word", F.lit(1), n))).alias("begin")
    code = F.xxhash64("word").alias("code")
    return (
        words.select("toxic", "before", code, begin)
        .groupBy("begin", "before")
        .agg(
            F.max("toxic").alias("toxic"), F.max(~F.col("toxic")).alias("clean"),
            F.min("code").alias("low"), F.max("code").alias("high"),
        )
        .groupBy("begin")
        .agg(
            F.count_if("toxic").alias("toxic"), F.count_if("clean").alias("clean"),
            (F.min("low") != F.max("high")).alias("several"),
        )
        .where(F.col("toxic") >= least)
    )


def learned_terms(sample: DataFrame) -> list[str]:
    """Stems of words of the sample that mark toxic documents.

    Beginnings of words are counted by the distinct words before them, so copies of a document
    count once. Of those that hardly occur in clean documents each is extended for as long as it
    keeps nine tenths of its count. A term's count must be too high for a word that falls on
    toxic and clean documents by chance. Longer beginnings are only counted for words whose
    shorter ones are frequent, so words may have any length.
    """
    toxic = F.col("label") == 1
    share = sample.agg(F.avg(toxic.cast("double"))).first()[0] or 0.0
    if not 0 < share < 1:
        return []
    least = float(np.log(CHANCE) / np.log(share))
    split = F.split(F.lower("text"), r"[\s\p{P}\p{S}]+")
    pairs = F.arrays_zip(split.alias("word"), F.concat(F.array(F.lit("")), split).alias("before"))
    words = sample.select(toxic.alias("toxic"), F.inline(pairs).alias("word", "before"))
    words = words.where(F.char_length("word") >= SHORTEST).distinct()
    rows, shortest, longest = [], SHORTEST, STEP
    while True:
        found = saved(_beginnings(words, shortest, longest, least), "beginnings")
        # The sample bounds how many beginnings are so frequent.
        rows += found.where("toxic > 20 * clean").collect()
        further = found.where((F.char_length("begin") == longest) & F.col("several")).select("begin")
        if further.isEmpty():
            break
        words = words.where(F.char_length("word") > longest).join(
            F.broadcast(further), F.substring("word", 1, longest) == F.col("begin"), "left_semi"
        )
        shortest, longest = longest + 1, 2 * longest
    counts = {r["begin"]: r["toxic"] for r in sorted(rows, key=lambda r: (-r["toxic"], r["begin"]))}
    longer: dict[str, list[str]] = {}
    for begin in counts:
        longer.setdefault(begin[:-1], []).append(begin)
    terms = []
    for begin in sorted(counts, key=len):
        if begin[:-1] in counts or any(begin[:i] in counts for i in range(SHORTEST, len(begin))):
            continue
        term = begin
        while following := [x for x in longer.get(term, ()) if counts[x] >= 0.9 * counts[term]]:
            term = following[0]
        terms.append(term + "*")
    return sorted(terms)


def ordinary_spellings(sample: DataFrame, terms: list[str]) -> list[str]:
    """Spellings one edit from a term that two or more clean documents of the sample use.

    Those of a single clean document are left out: they show how often words that the sample
    does not know match by chance, and the weights are fitted to that.
    """

    def make():
        lexicon = Lexicon(terms)

        def misspelled(word):
            found = list(lexicon.hits(word))
            return [x[2] for x in found] if found and min(found)[0] else []

        close = Memo(lambda text: [x for _, _, found in spelled(text.lower(), misspelled) for x in found])
        return lambda texts: {"words": [sorted({x for w in set((t or "").split()) for x in close[w]}) for t in texts]}

    found = with_text_results(sample, make, "words array<string>", ("label",))
    toxic = F.col("label") == 1
    counts = found.select("label", F.explode("words").alias("word")).groupBy("word")
    counts = counts.agg(F.count_if(toxic).alias("toxic"), F.count_if(~toxic).alias("clean"))
    rows = counts.where("clean > 1 and toxic <= 20 * clean").select("word").collect()
    return sorted(r["word"] for r in rows)


FEATURES = 5


def features(text: str | None, hits: Memo) -> list[float]:
    """All hits and misspelled hits, each in plain use and quoted, and hits per word, damped."""
    words = (text or "").split()
    counts = [0] * 4
    for i, found in enumerate(map(hits.__getitem__, words)):
        if not found:
            continue
        near = words[max(0, i - WINDOW) : i + WINDOW + 1]
        reported = any(w[a:b].lower() in REPORTING for w in near for a, b in parts(w))
        for edits, in_quotes in found:
            quoted = reported or in_quotes
            counts[quoted] += 1
            counts[2 + quoted] += edits > 0
    return [float(np.log1p(c)) for c in counts] + [min(1.0, 20 * counts[0] / max(1, len(words)))]


def fitted(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression with an intercept, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + ridge * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


class ToxicityModel:
    """A lexicon, the ordinary spellings close to its terms, and the weights of its hits."""

    def __init__(self, terms: list[str], weights: np.ndarray, ordinary: Iterable[str] = ()):
        self.terms, self.weights, self.ordinary = terms, weights, ordinary

    @classmethod
    def learned(cls, docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityModel:
        """Learn from at most ``rows`` documents of each label that are not held out.

        Without labelled documents every text has the same low score.
        """
        sample = labelled_sample(docs, labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "toxic", rows)
        terms = learned_terms(sample)
        ordinary = ordinary_spellings(sample, terms) if terms else []
        keep = with_text_results(sample, lambda: _measure(terms, ordinary), "x array<double>", ("label",))
        # A row of a few numbers for each document of the sample.
        found = keep.toPandas()
        if found["label"].nunique() < 2:
            return cls([], np.array([0.0] * FEATURES + [-3.0]))
        x, y = np.stack(found["x"]), found["label"].to_numpy(float)
        disguised = x[y == 1]
        disguised[:, 2:4] = disguised[:, :2]
        weights = fitted(np.concatenate([x, disguised]), np.concatenate([y, np.ones(len(disguised))]))
        return cls(terms, weights, ordinary)

    def scorer(self):
        """A function from texts to scores between 0 and 1."""
        measure = _measure(self.terms, self.ordinary)

        def score(texts: list) -> dict:
            x = np.array(measure(texts)["x"], float).reshape(-1, FEATURES)
            return {"score": 1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30)))}

        return score


def _measure(terms: list[str], ordinary: Iterable[str]):
    lexicon = Lexicon(terms, ordinary=ordinary)

    def found(text: str) -> list[tuple[int, bool]]:
        """Edits of each hit in a text without white space, and whether it is in quotation marks."""
        text = text.lower()
        return [
            (hit[0], not QUOTES.isdisjoint(text[:a]) and not QUOTES.isdisjoint(text[b:]))
            for a, b, hit in spelled(text, lexicon.find)
        ]

    hits = Memo(found)
    return lambda texts: {"x": [features(t, hits) for t in texts]}


def with_toxicity(docs: DataFrame, model: ToxicityModel, keep=("doc_id",), text: str = "text") -> DataFrame:
    """``keep`` with the ``score`` of each text; null and empty texts have that of no hit."""
    return with_text_results(docs, model.scorer, "score double", keep, text)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity score of every document, and whether it was kept from learning."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    model = ToxicityModel.learned(docs, labels)
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return with_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", predicted)
