"""Ranked search against scoring every document directly; all texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from lumbung.llm import search
from lumbung.llm.storage import new_folder

DOCS, ITEMS = "doc_id long, text string, m string, n string", "item_id long, text string, term string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def direct(docs, items, k=10):
    """The best documents of every item by the formula, in whole numbers."""
    counts = [(doc_id, Counter(TERM.findall((text or "").translate(UPPER)))) for doc_id, text in docs]
    counts = [(doc_id, c) for doc_id, c in counts if c]
    total, words = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    out = []
    for item_id, text in items:
        terms, scored = TERM.findall((text or "").translate(UPPER)), []
        for doc_id, c in counts:
            m = 25 + 75 * sum(c.values()) * total // words
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in terms if t in c
            )
            scored.append((-score, doc_id is None, doc_id))
        best = sorted(s for s in scored if s[0] < 0)[:k]
        out += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(best, 1)]
    return sorted(out)


def made_up():
    draw = random.Random(2)
    words = ["Ka", "lo", "mi", "té", "É", "x9", "rus", "ban"] + [f"w{i}" for i in range(200)]
    weights = [200 // (i + 1) for i in range(len(words))]
    docs = [(i, draw.choice([" ", "-", "\n_"]).join(draw.choices(words, weights, k=draw.choice([1, 5, 20, 20, 20, 200])))) for i in range(400)]
    docs += [(900 + i, docs[3][1]) for i in range(15)] + [(800, None), (801, ""), (802, "-- ??"), (803, "\x85\xa0 ½"), (None, docs[3][1])]
    items = [(i, " ".join(draw.choices(words, k=draw.choice([1, 3, 30])))) for i in range(30)]
    items += [(50, None), (51, "never-seen"), (52, docs[3][1]), (53, "KA ka Ka"), (54, "\x85\xa0")]
    return docs, items


@pytest.mark.parametrize("sizes", [(1 << 20, 1024, 256), (300, 3, 4)])
def test_ranks_equal_direct_scores(spark, monkeypatch, sizes):
    pack_words, slice_docs, block = sizes
    monkeypatch.setattr(search, "BLOCK", block)
    docs, items = made_up()
    path = new_folder(spark, "search-index")
    search.build_index(spark.createDataFrame([(*d, "old", "old") for d in docs], DOCS).repartition(3), path, "text", pack_words, slice_docs)
    asked = spark.createDataFrame([(*i, "old") for i in [*items, items[0]]], ITEMS)
    found = search.search(search.read_index(spark, path), asked)
    assert sorted(map(tuple, found.collect())) == direct(docs, items)


def test_empty_tables(spark):
    none, one = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "ka", "", "")], DOCS)
    items = spark.createDataFrame([(1, "ka", "")], ITEMS)
    for docs, asked in ((none, items), (one, items.limit(0))):
        path = new_folder(spark, "search-index")
        search.build_index(docs, path)
        assert search.search(search.read_index(spark, path), asked).count() == 0
