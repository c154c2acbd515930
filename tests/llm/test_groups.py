"""Similarity joins, repeated passages and benchmark search against brute force."""

import random
import re

import pytest
from pyspark.sql import functions as F

from storylens.llm import jobs
from storylens.llm.components import components
from storylens.llm.decontamination import find_benchmark_items
from storylens.llm.jaccard_join import similar_documents
from storylens.llm.simhash import fingerprint_documents, near_copies
from storylens.llm.substring_dedup import remove_repeats

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, component_id string, n string"


def made_up_texts(seed=0):
    """Random words; near copies, exact copies, shared passages and odd rows."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefgh") * rng.randint(1, 3) + rng.choice(["", ",", "É", "X"])
    passage = [word() for _ in range(12)]
    texts = [[word() for _ in range(rng.randint(1, 60))] for _ in range(40)]
    for base in texts[:12]:
        for _ in range(4):
            copy = list(base)
            copy[rng.randrange(len(copy))] = word()
            texts.append(copy)
    texts += [texts[3], texts[3], passage, *([*x[:9], *passage, *x[9:]] for x in texts[20:30])]
    rows = [rng.choice([" ", "  ", "\n"]).join(x) for x in texts]
    return list(enumerate([*rows, None, "", " \t ", "one", "one", "long " * 30_000]))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None, "x", "y") for i, t in made_up_texts()], SCHEMA).repartition(3)


def roots(ids, linked):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                x, y = find(a), find(b)
                parent[max(x, y)] = min(x, y)
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("n,percent", [(4, 85), (2, 60)])
def test_similar_documents(docs, n, percent):
    sets = {}
    for i, text in made_up_texts():
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} or ({tuple(words)} if words else set())
    want = roots(sets, lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, n, percent).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in sets}


def test_remove_repeats(docs):
    texts = {i: WORD.findall(t or "") for i, t in made_up_texts()}
    first = {}
    for i, words in texts.items():
        for k in range(len(words) - 9):
            first.setdefault(tuple(words[k:k + 10]), i)
    want = {}
    for i, words in texts.items():
        kept = [True] * len(words)
        for k in range(len(words) - 9):
            if first[tuple(words[k:k + 10])] < i:
                kept[k:k + 10] = [False] * 10
        want[i] = (" ".join(w for w, keep in zip(words, kept) if keep), len(words), len(words) - sum(kept))
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in remove_repeats(docs, window=10).collect()} == want


def test_neighbouring_copies_of_one_window(spark):
    line, end = [" ".join(f"{x}{i}" for i in range(10)) for x in "ab"]
    texts = [line, line, "", "c d " * 8, None, "c d " * 8, "x y z " + end, end + " u v w"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: (r.text, r.n_removed) for r in remove_repeats(docs, window=10).collect()}
    assert got == {0: (line, 0), 1: ("", 10), 2: ("", 0), 3: (("c d " * 8).strip(), 0), 4: ("", 0), 5: ("", 16), 6: ("x y z " + end, 0), 7: ("u v w", 10)}


def test_benchmark_items(spark, docs):
    rng = random.Random(1)
    texts = dict(made_up_texts())
    items = [(0, texts[24]), (1, "no such words anywhere in here"), (2, None), (3, ""), (4, " ".join(texts[5].split()[:20])), (None, "one")]
    items += [(10 + i, " ".join(rng.choices(texts[i].split(), k=3) + texts[i].split())) for i in range(20)]

    def runs(text, n=5):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()

    want = {(d, i) for i, item in items if i is not None and runs(item) for d, text in texts.items()
            if 100 * len(runs(item) & runs(text, len(min(runs(item))))) >= 80 * len(runs(item))}
    found = find_benchmark_items(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert want and {(r.doc_id, r.item_id) for r in found.collect()} == want


def test_short_benchmark_items(spark):
    docs = spark.createDataFrame([(1, "So the answer is forty two, of course."), (2, "Forty-two"), (3, "forty and two more words here"), (4, "x")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "forty two"), (2, "X"), (3, "the answer is forty"), (4, "of course not")], "item_id long, text string")
    assert {tuple(r) for r in find_benchmark_items(docs, items).collect()} == {(1, 1, 1, 1), (2, 1, 1, 1), (4, 2, 1, 1), (1, 3, 1, 1)}


def test_near_fingerprints(spark):
    rng = random.Random(2)
    marks = [rng.getrandbits(256) for _ in range(30)]
    marks += [m ^ sum(1 << b for b in rng.sample(range(256), k)) for m in marks[:15] for k in (0, 2, 3, 4)]
    rows = [(i, f"{m:064x}") for i, m in enumerate(marks)] + [(900, "0" * 64), (901, "0" * 64), (902, None)]
    want = roots(range(len(marks)), lambda a, b: (marks[a] ^ marks[b]).bit_count() <= 3)
    got = {r.doc_id: r.class_id for r in near_copies(spark.createDataFrame(rows, "doc_id long, fingerprint string")).collect()}
    assert got == {**want, 900: 900, 901: 901, 902: 902}


def test_near_fingerprints_that_differ_in_every_block(spark):
    rng = random.Random(4)
    marks = [rng.getrandbits(256) for _ in range(40)]
    for base in marks[:30]:
        for bits in (16, 30, 39, 40):
            flipped = {16 * block + rng.randrange(16) for block in range(16)}
            flipped |= set(rng.sample(sorted(set(range(256)) - flipped), bits - 16))
            marks.append(base ^ sum(1 << b for b in flipped))
    marks += [marks[0] ^ 1 << b for b in range(100)]                # many with equal parts
    rng.shuffle(marks)
    want = roots(range(len(marks)), lambda a, b: (marks[a] ^ marks[b]).bit_count() <= 39)
    rows = spark.createDataFrame([(i, f"{m:064x}") for i, m in enumerate(marks)], "doc_id long, fingerprint string")
    assert {r.doc_id: r.class_id for r in near_copies(rows, 39, 16).collect()} == want


def test_edited_texts_are_near_copies(spark, scratch):
    rng = random.Random(3)
    texts = [[f"w{rng.randrange(5000)}" for _ in range(250)] for _ in range(40)]
    for base in texts[:40]:
        for edits in (1, 3):
            copy = list(base)
            for at in rng.sample(range(250), edits):
                copy[at] = "edited"
            texts.append(copy)
    tables = f"{scratch}/edited"
    spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id long, text string").write.parquet(f"{tables}/documents.parquet")
    got = {r.doc_id: r.class_id for r in jobs.document_fingerprints(spark, tables).collect()}
    assert got == {i: i if i < 40 else (i - 40) // 2 for i in range(120)}


def test_fingerprints(docs):
    got = {r.doc_id: r.fingerprint for r in fingerprint_documents(docs).collect()}
    texts = dict(made_up_texts())
    assert all(got[a] == got[b] for a in texts for b in texts if texts[a] == texts[b])
    assert got[3] != got[4] and all(len(x) == 64 for x in got.values())


def test_components(spark):
    chain = [(i, i + 1) for i in range(100, 160)] + [(7, 7), (5, 3), (3, 5), (None, 1), (9, 5)]
    got = {r.node: r.component for r in components(spark.createDataFrame(chain, "x long, y long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, 7: 7, 3: 3, 5: 3, 9: 3}


def test_empty_tables(spark, docs):
    none = docs.where(F.lit(False))
    assert not similar_documents(none).collect() and not remove_repeats(none).collect() and not fingerprint_documents(none).collect()
    assert not find_benchmark_items(none, none.select(F.col("doc_id").alias("item_id"), "text")).collect()
