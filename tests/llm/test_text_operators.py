"""Small hand-made tables against brute-force answers and exact round trips.

All texts here are made up for the tests.
"""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest

from lumbung.llm import fingerprints, languages, links, mixture, near_duplicates, pieces, quality
from lumbung.llm import repeated_text, samples, sharding, token_files, toxicity
from lumbung.llm.storage import new_folder

SCHEMA = "doc_id long, text string, lang string, source string, score double, shard string"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(["ka", "lo", "mi", "té", "rus", "ban"], k=draw.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    base = prose(1, 200)
    near = base.split()
    near[20], near[120] = "changed", "again"
    texts = [
        base, base, " ".join(near), prose(2, 150), None, "", " \n\t ", "x", prose(3, 3), prose(4, 3000),
        prose(5, 60) + "\n" + base[200:600] + "\n" + prose(6, 60), "é" * 150 + "ok", "a  b \n c.", prose(2, 150) + " end",
    ]
    langs = ["aa", "bb", None]
    out = [(i, t, langs[i % 3], f"s{i % 2}" if i % 5 else None, 0.5, "old") for i, t in enumerate(texts)]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark, rows):
    """The same with null ids, a repeated id and a repeated row."""
    return spark.createDataFrame([*rows, rows[3], (None, *rows[9][1:]), (None, None, None, None, None, None), (5, *rows[3][1:])], SCHEMA)


def test_shards_hold_every_row_once_in_equal_counts(spark, docs, odd):
    for table in (docs, odd):
        found = sharding.shuffled_shards(table, shards=4, bucket_bytes=2000).toPandas()
        assert len(found) == table.count()
        counts = found.groupby("shard")["slot"].agg(["size", "min", "max", "nunique"])
        assert counts["size"].max() - counts["size"].min() <= 1
        assert (counts["min"] == 0).all() and (counts["max"] + 1 == counts["size"]).all()
        assert (counts["nunique"] == counts["size"]).all()
    again = [sharding.shuffled_shards(docs, 4, bucket_bytes=2000).select("doc_id", "shard", "slot").collect() for _ in (1, 2)]
    assert sorted(again[0]) == sorted(again[1])
    assert sharding.shuffled_shards(docs.limit(0)).count() == 0


def test_near_copies_share_a_class_and_others_do_not(docs, odd):
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found[0] == found[1] == found[2] == 0 and found[3] == found[13] == 3 and found[4] == found[5] == 4
    assert all(found[i] == i for i in (6, 7, 8, 9, 10, 11, 12))
    kept = near_duplicates.without_near_duplicates(odd)
    assert kept.columns == odd.columns
    texts = [r.text for r in kept.collect()]
    assert len(texts) == 10 and len(set(texts)) == 10
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_common_passages_weigh_less_than_rare_ones():
    """Counts as of a million documents of 400 runs, one in a hundred of which has a licence."""
    own, licence, other = (" ".join(f"{name}{i}" for i in range(n)) for name, n in (("a", 304), ("b", 104), ("c", 34)))
    counts = np.full((2, 1 << near_duplicates.WIDTH_BITS), 400_000_000 >> near_duplicates.WIDTH_BITS)
    for row, cells in zip(counts, near_duplicates._cells(near_duplicates.counted_runs([licence.encode()])[0])):
        row[cells] += 10_000
    weighted = near_duplicates.weighted_runs(near_duplicates.Frequencies(counts, 1_000_000))
    assert links.similarity(weighted, own.encode(), f"{own} {licence}".encode()) > 0.8
    assert links.similarity(weighted, licence.encode(), f"{licence} {other}".encode()) < 0.7


def test_only_similar_long_texts_share_keys():
    words = [[f"{name}{i}" for i in range(200_000)] for name in "ab"]
    near = list(words[0])
    for at in random.Random(3).sample(range(len(near)), 3000):
        near[at] = f"c{at}"
    data = [" ".join(w).encode() for w in (*words, near)]
    frequencies = near_duplicates.Frequencies(np.zeros((2, 1 << near_duplicates.WIDTH_BITS)), 1000)
    one, other, close = links.band_keys(near_duplicates.sampled(data, frequencies).view(np.uint64), near_duplicates.ROWS)
    assert not (one == other).any() and (one == close).any()


def test_shared_draws_estimate_the_weighted_similarity():
    frequencies = near_duplicates.Frequencies(np.zeros((2, 1 << near_duplicates.WIDTH_BITS)), 1000)
    weighted, errors, found = near_duplicates.weighted_runs(frequencies), [], []
    for seed in range(200):
        draw = random.Random(seed)
        words = [f"w{seed}-{i}" for i in range(300)]
        phrase = [f"p{i}" for i in range(8)] * draw.randint(1, 12)
        edited = list(words)
        for at in draw.sample(range(300), draw.randint(1, 12)):
            edited[at] = "new"
        pair = [" ".join(words + phrase).encode(), " ".join(edited + phrase[: 8 * draw.randint(1, 12)]).encode()]
        exact = links.similarity(weighted, *pair)
        draws = near_duplicates.sampled(pair, frequencies)
        errors.append((draws[0] == draws[1]).mean() - exact)
        if exact >= near_duplicates.SIMILARITY:
            keys = links.band_keys(draws.view(np.uint64), near_duplicates.ROWS)
            found.append((keys[0] == keys[1]).any())
    assert abs(np.mean(errors)) < 0.03 and len(found) > 30 and np.mean(found) > 0.95


@pytest.mark.parametrize("block_bytes", [links.BLOCK_BYTES, 20_000])
def test_no_link_is_lost_in_a_large_group_of_near_copies(spark, monkeypatch, block_bytes):
    """Copies so far edited that many are similar to a few of the others only."""
    monkeypatch.setattr(links, "BLOCK_BYTES", block_bytes)
    draw, base = random.Random(8), prose(20, 300).split()
    texts = []
    for i in range(150):
        words = list(draw.choice(texts).split() if i % 3 and texts else base)
        for at in draw.sample(range(300), draw.randint(3, 12)):
            words[at] = f"w{draw.randrange(10**9)}"
        texts.append(" ".join(words))
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            near = links.similarity(fingerprints.equal_runs, texts[i].encode(), texts[j].encode()) >= 0.8
            if near and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert 1 < len(set(group)) < len(texts)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in fingerprints.similar_documents(table).collect()}
    assert [found[i] for i in range(len(texts))] == group


def test_fingerprints_of_edited_texts(docs, rows):
    found = {r.doc_id: r for r in fingerprints.edited_likeness(docs).collect()}
    assert len(found) == len(rows)
    for i, row in enumerate(rows):
        text, following = row[1] or "", rows[i - 1][1] or ""
        third = len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        assert found[i].n_chars == len(text)
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        exact = links.similarity(fingerprints.equal_runs, text.encode(), edited.encode())
        assert abs(found[i].near_edited - exact) < 0.2
    assert found[0].fingerprint == found[1].fingerprint and found[1].near_next == 1.0
    classes = {r.doc_id: r.class_id for r in fingerprints.similar_documents(docs).collect()}
    assert classes[0] == classes[1] == classes[2] == 0 and classes[9] == 9


def test_likeness_is_that_of_the_returned_fingerprints(spark):
    """Long texts too: their minima are small numbers."""
    texts = [" ".join(f"{name}{i}" for i in range(200_000)) for name in "ab"] + [prose(30, 300), prose(30, 280)]
    found = fingerprints.edited_likeness(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = {r.doc_id: r for r in found.collect()}

    def equal(a, b):
        size = len(a) // fingerprints.PERMUTATIONS
        return np.mean([a[i : i + size] == b[i : i + size] for i in range(0, len(a), size)])

    for i, row in rows.items():
        assert equal(row.fingerprint, row.edited_fingerprint) == row.near_edited
        assert i == 0 or equal(row.fingerprint, rows[i - 1].fingerprint) == row.near_next
    assert rows[1].near_next < 0.05 and rows[3].near_next > 0.8


def test_token_files_round_trip(spark, rows):
    from tokenizers import Tokenizer

    special = "<|endoftext|> one<|endoftext|>two <|endoftext|>, three  <|endoftext|>\n<|endoftext|>."
    rows = [*rows, (len(rows), special, "aa", None, 0.5, "old")]
    docs = spark.createDataFrame(rows, SCHEMA)
    tokenizer = Tokenizer.from_file(VOCABULARY)
    ids = [tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [token_files.END_ID] for r in rows]
    path = new_folder(spark, "test-tokens")
    token_files.write_token_files(docs, path, VOCABULARY)
    found = sorted(token_files.read_documents(spark, path).collect())
    starts = np.cumsum([0, *map(len, ids)])
    assert [tuple(r) for r in found] == [
        (i, starts[i], len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for i, x in enumerate(ids)
    ]
    flat = [x for doc in ids for x in doc]
    wanted = [0, 1, 777, len(flat) - 1]
    assert sorted(map(tuple, token_files.read_tokens(spark, path, wanted).collect())) == [(p, flat[p]) for p in wanted]


@pytest.mark.parametrize("size", [0, 1, 7, 513, 5000])
def test_addressable_codes(size):
    ids = np.random.default_rng(size).choice([3, 255, 256, 50_256, 70_000, 1 << 31], size).astype(np.uint32)
    levels = token_files.pack(ids)
    assert (token_files.unpack(levels) == ids).all()
    assert [token_files.token_at(levels, i) for i in range(size)] == ids.tolist()


def test_misspelled_terms_are_found_within_one_edit():
    lexicon = toxicity.Lexicon(["grumble", "zork*", "snark*"])
    assert lexicon.find("grumble") == (0, "grumble") and lexicon.find("zorkish") == (0, "zork*")
    for word in ("grumble", "grmble", "grummble", "grunble"):
        assert lexicon.find(word) in ((0, "grumble"), (1, "grumble"))
    assert lexicon.find("snrk") == (1, "snark*")
    assert lexicon.find("grumbles!") is None and lexicon.find("zrk") is None and lexicon.find("") is None


def test_an_edit_may_fall_on_the_first_letter():
    lexicon = toxicity.Lexicon(["grumble", "snark*"], ordinary=["crumble"])
    for word in ("9rumble", "rumble", "xgrumble", "@grumble"):
        assert lexicon.find(word) == (1, "grumble")
    assert lexicon.find("5narky") == lexicon.find("narky") == (1, "snark*")
    assert lexicon.find("crumble") is None and lexicon.find("9rumbl") is None


def test_terms_are_found_between_any_marks():
    measure = toxicity._measure(["grumble*", "snark*"], [])
    hit, misspelled, quoted = ([c > 0 for c in x] for x in ([1, 0, 0, 0], [1, 0, 1, 0], [0, 1, 0, 0]))
    for text in ("¡Grumble!", "—grumble", "you-grumble", "ugly/snark", "so_grumble…", "¿snark?"):
        assert [x > 0 for x in measure([text])["x"][0][:4]] == hit, text
    for text in ("gr*mble", "you-gr*mble", "sn@rk-x", "@rumble"):
        assert [x > 0 for x in measure([text])["x"][0][:4]] == misspelled, text
    for text in ("«grumble»,", "('snark')", "wrote: grumble", '"you-grumble"'):
        assert [x > 0 for x in measure([text])["x"][0][:4]] == quoted, text
    two, one = measure(["grumble/snark", "grumble"])["x"]
    assert two[0] > one[0]


def test_toxicity_learns_terms_from_labels(spark):
    texts = [(i, prose(i, 40) + (" grumbler " + prose(i + 999, 5) if i % 3 == 0 else "")) for i in range(300)]
    docs = spark.createDataFrame([*texts, (300, None), (301, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)] + [(None, 1), (301, None)], "doc_id long, toxic int")
    model = toxicity.ToxicityModel.learned(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.with_toxicity(docs, model).collect()}
    assert all((scores[i] >= toxicity.THRESHOLD) == (i % 3 == 0) for i in range(300))
    assert scores[300] == scores[301] < toxicity.THRESHOLD
    disguised = spark.createDataFrame([(i, prose(i + 5000, 40) + w) for i, w in enumerate((" 9rumbler", " $rumbler", ""))], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.with_toxicity(disguised, model).collect()}
    assert scores[0] >= toxicity.THRESHOLD and scores[1] >= toxicity.THRESHOLD > scores[2]
    nothing = toxicity.ToxicityModel.learned(docs, labels.limit(0))
    assert toxicity.with_toxicity(docs, nothing).count() == 302


def test_terms_may_differ_from_clean_words_late_in_a_word(spark):
    """Clean and toxic documents share the first 30 letters of a made-up word."""
    stem = "grumblezorkish" * 2 + "ab"
    texts = [(f"{prose(i, 8)} {stem}{'vex' if i % 2 else 'lull'}{prose(i + 500, 1)}", i % 2) for i in range(200)]
    terms = toxicity.learned_terms(spark.createDataFrame(texts, "text string, label int"))
    assert [t for t in terms if t.startswith("grum")] == [stem + "vex*"]


def brute_force_cuts(texts):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        cut = bytearray(len(data))
        for i in range(len(data) - repeated_text.LENGTH + 1):
            window = data[i : i + repeated_text.LENGTH]
            if window in seen:
                cut[i : i + repeated_text.LENGTH] = b"\1" * repeated_text.LENGTH
            seen.add(window)
        out.append((len(data), sum(cut), bytes(b for b, c in zip(data, cut) if not c)))
    return out


def test_repeats_are_cut_as_by_brute_force(spark, docs, odd, rows):
    found = sorted(repeated_text.without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "kept").collect())
    assert [(r[1], r[2], bytes(r[3])) for r in found] == brute_force_cuts([r[1] for r in rows])
    cut = repeated_text.without_repeats(odd)
    assert cut.count() == odd.count() and "score" in cut.columns
    assert repeated_text.without_repeats(docs.limit(0)).count() == 0


def test_budgets_go_to_siblings_first(spark):
    leaves = spark.createDataFrame(
        [("a", "x", 10), ("a", "y", 1000), ("b", "x", 1000), ("b", None, 1000)], "domain string, lang string, capacity long"
    )
    found = mixture.budgets(leaves, ["domain", "lang"], {"domain": {"a": 3.0}}, 400).collect()
    assert {(r.domain, r.lang): round(r.budget, 6) for r in found} == {
        ("a", "x"): 10, ("a", "y"): 290, ("b", "x"): 50, ("b", None): 50
    }
    short = mixture.budgets(leaves.where("capacity = 10 or domain = 'b'"), ["domain", "lang"], {}, 400).collect()
    assert {(r.domain, r.lang): round(r.budget, 6) for r in short} == {("a", "x"): 10, ("b", "x"): 195, ("b", None): 195}


def test_mixture_reads_leaves_up_to_their_budget(odd):
    found = mixture.mixed(odd, ["lang", "source"], {}).toPandas()
    assert found["copies"].between(1, mixture.EPOCHS + 1).all()
    assert mixture.mixed(odd.limit(0), ["lang"], {}).count() == 0


def test_languages_of_held_out_texts(spark):
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["stre", "und", "ich"]}
    rows = []
    for i in range(200):
        lang = ("aa", "bb")[i % 2]
        draw = random.Random(i)
        rows.append((i, " ".join("".join(draw.choices(sounds[lang], k=2)) for _ in range(30)), lang))
    docs = spark.createDataFrame([*rows, (200, None, "aa"), (201, "12 !", None), (202, "ka" * 4000, None)], "doc_id long, text string, lang string")
    model = languages.LanguageModel.learned(docs, PIECES)
    found = {r.doc_id: r for r in languages.with_languages(docs, model).collect()}
    assert all(found[i].lang_pred == rows[i][2] for i in range(200))
    assert found[200].lang_pred == found[201].lang_pred == languages.UNKNOWN and found[202].lang_pred == "aa"


def test_forward_sums_all_segmentations():
    lattice = languages.Lattice(["a", "b", "ab"])
    table = np.array([[0.1], [0.3], [0.2], [0.4], [0.0]])
    assert np.allclose(np.exp(lattice.forward(["ab", "c"], table)), [[0.3 * 0.2 + 0.4], [0.1]])


def test_long_words_sum_all_segmentations_too():
    """The count of all segmentations of a word of one letter has a closed form."""
    lattice = languages.Lattice(["a", "aa"])
    table = np.array([[0.0], [1e-6], [2e-12], [0.0]])  # n letters: (2**(n + 1) + (-1)**n) / 3 * 1e-6**n
    sizes = np.array([1, 5, 16, 17, 33, 900])
    exact = [np.log((2.0 ** (n + 1) + (-1.0) ** n) / 3) + n * np.log(1e-6) for n in sizes]
    assert np.allclose(lattice.forward(["a" * n for n in sizes], table)[:, 0], exact)
    uses = lattice.expected({"a" * 900: 2}, table[:, 0])
    assert np.isclose(uses[1] + 2 * uses[2], 1800)


def test_quality_measures_and_policies(docs):
    found = quality.measure(["a b c\na b c\nd|", None, "x  #y\n\n"])
    assert [found[k] for k in found] == [[7, 0, 2], [8, 0, 3], [1, 0, 1], [1, 0, 0], [6, 0, 0], [0, 0, 0], [3, 0, 1]]
    assert quality.repeated_words(list("abcabcx")) == 6 and quality.repeated_words(list("aaaa")) == 4
    ledger = quality.ledger(docs)
    kept = {p: ledger.where(quality.passes(p)).count() for p in quality.POLICIES}
    assert kept["base"] >= kept["2"] >= kept["3"] > 0
    report = {r.rule: (r.failed, r.only_this_rule) for r in quality.ablation(ledger, "base").collect()}
    assert report["few_words"][0] == ledger.where("n_words < 50").count()


def test_repeated_lines_are_a_share_of_the_lines(spark):
    lines = [prose(i, 10) for i in range(40, 50)]
    texts = ["\n".join(lines[:6] + lines[:4]), "\n".join(lines[:7] + lines[:3])]
    found = quality.ledger(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    repeated = {r.doc_id: r.failures & quality.bits("repeated_lines") > 0 for r in found.collect()}
    assert repeated == {0: True, 1: False}


def test_pieces_match_the_reference_encoder(docs, rows):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=PIECES)
    found = {r.doc_id: r for r in pieces.with_pieces(docs, PIECES).collect()}
    for i, row in enumerate(rows):
        text = row[1] or ""
        assert found[i].token_ids == model.encode(text) and found[i].decoded == text
    transducer = pieces.PieceTransducer.compiled(PIECES)
    for text in ("日本 🎉", "a" * 300, " x  y ", "tab\tend\n"):
        assert transducer.encode(text) == model.encode(text) and transducer.decode(transducer.encode(text)) == text


def test_budgets_equal_filling_by_hand_and_a_weight_of_0_leaves_a_name_out(spark):
    leaves = [("a", "x", 100), ("a", "y", 1000), ("b", "x", 1000), ("b", "y", 50), ("c", "x", 500), (None, "x", 10)]
    leaves = spark.createDataFrame(leaves, "lang string, source string, capacity long")
    weights = {"lang": {"a": 3.0, "b": 1.0, "c": 0}, "source": {"y": 0.5}}
    found = {(r.lang, r.source): r.budget for r in mixture.budgets(leaves, ["lang", "source"], weights, 810).collect()}
    # Nothing for c; 10 fill the unnamed language; 600 and 200 for a and b; x of a and y of b are full.
    expected = {("a", "x"): 100, ("a", "y"): 500, ("b", "x"): 150, ("b", "y"): 50, ("c", "x"): 0, (None, "x"): 10}
    assert found == pytest.approx(expected)


def test_only_letters_make_a_language(spark):
    assert languages.letter_words("½ ② 12 _ !") == [] and languages.letter_words("a½b Cd") == ["a", "b", "cd"]


def test_samples_take_the_first_hashes_of_each_label(spark):
    rows = [(i, f"text {i}", i % 3 if i % 7 else None, "old") for i in range(500)]
    docs = spark.createDataFrame([*rows, rows[5], (None, "t", 1, "old")], "doc_id long, text string, kind int, label string")
    found = samples.labelled_sample(docs, docs, "kind", 20).toPandas()
    assert set(found["label"]) == {0, 1, 2} and found.drop_duplicates().groupby("label").size().eq(20).all()
    assert not {int(t.split()[1]) for t in found["text"]} & {i for i in range(500) if zlib.crc32(str(i).encode()) % 4 == 2}
