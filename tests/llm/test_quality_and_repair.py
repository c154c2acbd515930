"""Outliers, whitening and conversation repair against plain versions."""

import heapq
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from storylens.llm.conversation_repair import cheapest_edits, conversation_digests, plan_repairs, repaired_turns
from storylens.llm.eigen import leading_eigenpairs
from storylens.llm.outliers import judge_documents
from storylens.llm.simhash import fingerprint_documents
from storylens.llm.jaccard_join import similar_documents
from storylens.llm.substring_dedup import remove_repeats
from storylens.llm.whitening import fit_whitening, identity_error, usable, whiten
from storylens.llm.words import Words, _powers

WORD = re.compile("[^\x20\x09-\x0D]+")


def statistics(text):
    text = text or ""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    count = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if count[run] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(covered))


def test_document_outliers(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7)))
    plain = [" ".join(word() for _ in range(rng.randint(20, 90))) + ".\n" + word() for _ in range(80)]
    noisy = [" | ".join(word() for _ in range(40)) for _ in range(8)]                     # made-up table debris
    odd = [None, "", " \t\n", "one two", "a b c d e f g h i j", "same line here\n" * 9, "x 😀 y " * 5, "w " * 30_000]
    texts = [*plain, *noisy, *odd, plain[0], plain[0]]
    rows = [(i, text, "en" if i % 9 else None, "web", "clash") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, distance string")
    found = {row.doc_id: row for row in judge_documents(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_lines, row.n_dup_lines, row.n_repeat_words) == statistics(text)
        assert row.base_failed == (row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words)
        assert row.kept is False if row.base_failed else row.kept == (row.distance <= 18.4668)
    assert all(found[i].kept for i in range(80))
    assert not any(found[i].kept for i in range(80, 88))
    assert judge_documents(docs.where("false")).count() == 0


@pytest.mark.parametrize("kind", ["random", "equal values", "one direction", "zero"])
def test_leading_eigenpairs(kind):
    random_ = np.random.default_rng(3).standard_normal((40, 40))
    made = {"random": random_ @ random_.T, "equal values": np.eye(40) * 3, "one direction": np.outer(random_[0], random_[0]), "zero": np.zeros((40, 40))}[kind]
    values, vectors = leading_eigenpairs(made, 12)
    expected = np.linalg.eigvalsh(made)[::-1][:12]
    scale = max(abs(expected[0]), 1.0)
    assert np.allclose(values, expected, atol=1e-12 * scale)
    assert np.allclose(vectors @ vectors.T, np.eye(12), atol=1e-12)
    assert np.allclose(made @ vectors.T, vectors.T * values, atol=1e-12 * scale)


def test_whitening(spark):
    made = np.random.default_rng(5).standard_normal((300, 6)) * [5, 4, 3, 2, 1, 0] + 1000
    rows = [(i, [float(x) for x in v], "clash") for i, v in enumerate(made)]
    rows += [(300, None, ""), (301, [1.0] * 5 + [None], ""), (302, [float("nan")] * 6, ""), (303, [float("inf")] * 6, "")]
    table = spark.createDataFrame(rows, "id long, vector array<double>, whitened string").drop("whitened").where(usable("vector")).repartition(5)
    model = fit_whitening(table, components=6)
    assert model.count == 300 and len(model.variances) == 5          # the last dimension never changes
    result = whiten(table, model)
    assert identity_error(result, "whitened") < 1e-9
    values, vectors = np.linalg.eigh(np.cov(made.T, bias=True))
    expected = (made - made.mean(0)) @ vectors[:, :0:-1] / np.sqrt(values[:0:-1])
    found = np.array([row.whitened for row in result.orderBy("id").collect()])
    assert np.allclose(np.abs(found), np.abs(expected), atol=1e-8)
    for few in (table.where("false"), table.where("id = 1")):
        assert [row.whitened for row in whiten(few, fit_whitening(few)).collect()] in ([], [[]])


def search(turns):
    """All edit sequences in the order of their cost and letters."""
    after = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
    missing = [2, 2, 3, 2]
    heap, done = [(0, "", 0, 0)], set()
    while True:
        cost, letters, i, node = heapq.heappop(heap)
        if i == len(turns) and node in (0, 3):
            return cost, letters
        if (i, node) in done:
            continue
        done.add((i, node))
        heapq.heappush(heap, (cost + 3, letters + "I", i, missing[node]))
        if i < len(turns):
            initial, fault = turns[i]
            heapq.heappush(heap, (cost + 4, letters + "D", i + 1, node))
            if fault in ("sound", "truncated"):
                stays = 3 * (fault == "truncated")
                heapq.heappush(heap, (cost + 3 + stays, letters + "R", i + 1, missing[node]))
                if (node, initial) in after:
                    heapq.heappush(heap, (cost + stays, letters + "K", i + 1, after[node, initial]))


def test_cheapest_edits():
    rng = random.Random(2)
    for _ in range(1500):
        turns = [(rng.choice("suaaux"), rng.choice(["sound"] * 4 + ["blank", "duplicate", "truncated"])) for _ in range(rng.randint(0, 9))]
        assert cheapest_edits(turns) == search(turns)
    assert cheapest_edits([("u", "sound"), ("a", "sound")] * 100_000) == (0, "KK" * 100_000)


def test_conversation_repair(spark):
    # made-up chat turns
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 1, "assistant", "Hello."), (1, 4, "user", "Well"),
            (2, None, "system", "Be nice."), (2, 3, "user", " \n"), (None, 0, None, None), (3, 0, "user", "A?"), (3, 1, "assistant", "B! ")]
    turns = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn int, role string, text string, audit string").repartition(4)
    plans = plan_repairs(turns)
    found = {row.conv_id: tuple(row)[1:] for row in plans.collect()}
    assert found == {1: (2, 0, 1, 1, 1, 8, "KKDD"), 2: (0, 1, 0, 0, 0, 8, "DD"), None: (0, 1, 0, 0, 0, 4, "D"), 3: (0, 0, 0, 0, 0, 0, "KK")}
    repaired = repaired_turns(turns, plans)
    assert sorted(map(tuple, repaired.where("conv_id = 1").collect())) == [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello.")]
    texts = {1: "user:Hi.\nassistant:Hello.", 3: "user:A?\nassistant:B! "}
    expected = {key: spark.range(1).select(F.sha2(F.lit(text), 256)).first()[0] for key, text in texts.items()}
    assert {row.conv_id: row.sha256 for row in conversation_digests(repaired).collect()} == expected
    none = turns.where("false")
    assert plan_repairs(none).count() == repaired_turns(none, plan_repairs(none)).count() == 0


def test_partitions_without_any_word(spark):
    """The first texts of a worker may all be null or empty."""
    words = Words(np.empty(0, np.uint8), np.zeros(3, np.int64))
    assert len(words.hashes) == len(_powers(3, 0)) == 0 and len(words) == 2
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string").coalesce(1)
    assert {row.component_id for row in similar_documents(docs, n=5, percent=80).collect()} == {1, 2}
    assert remove_repeats(docs, window=50).count() == fingerprint_documents(docs).count() == 2
