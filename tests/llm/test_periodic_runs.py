"""Repeated stretches against a direct search; all texts are made up for the tests."""

import hashlib
import random
import re

from lumbung.llm import periodic_runs

SCHEMA = "doc_id long, text string, runs string, start string"


def direct_runs(words):
    """(start, length, period) of every run, by comparing all words at all distances."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            length = j + period - i
            if j > i and length >= max(24, 3 * period):
                found.setdefault((i, length), period)
            i = max(j, i + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def direct_report(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = sorted(direct_runs(words), key=lambda r: (r[0], r[2]))
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
    lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
    collapsed = " ".join(w for i, w in enumerate(words) if i not in dropped)
    digests = [hashlib.sha256(t.encode()).hexdigest() for t in (lines, collapsed)]
    numbers = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
    return (len(runs), *numbers, *digests)


def texts():
    draw = random.Random(5)
    made = [None, "", " \t\n", "a", "la " * 23, "la " * 24, "x\x1cy\xa0z " * 40, "é ü " * 30 + "end"]
    for size in (30, 300, 900):
        for _ in range(12):
            words = []
            while len(words) < size:
                block = [draw.choice(["ka", "lo", "mi", "té"]) for _ in range(draw.choice([1, 2, 5, 40, size // 5]))]
                words += block * draw.choice([1, 1, 2, 3, 4, 9])
            made.append(draw.choice([" ", "\n", " \t"]).join(words))
    return made


def test_runs_equal_a_direct_search_also_across_tiles(spark):
    rows = [(i, t, "old", "old") for i, t in enumerate(texts())]
    # A null id, two texts under one id, and a row that occurs twice.
    rows += [(None, rows[20][1], None, None), (9, rows[21][1], None, None), rows[22]]
    docs = spark.createDataFrame(rows, SCHEMA)
    expected = sorted(((r[0], *direct_report(r[1])) for r in rows), key=repr)
    for tile in (periodic_runs.TILE_WORDS, 128):
        assert sorted(map(tuple, periodic_runs.run_report(docs, tile).collect()), key=repr) == expected


def test_columns_and_empty_tables_are_kept(spark):
    docs = spark.createDataFrame([(1, "a b " * 20, "old", "old")], SCHEMA)
    found = periodic_runs.with_runs(docs)
    assert found.columns == ["doc_id", "text", "start", "runs"]
    assert found.select("start", "runs").first().asDict(True) == {
        "start": "old", "runs": [{"start": 0, "length": 40, "period": 2}]
    }
    assert found.select(periodic_runs.collapsed_text()).first()[0] == "a b"
    assert periodic_runs.run_report(docs.limit(0)).count() == 0
