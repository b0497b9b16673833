"""Components of similar shingle sets against all pairs, on texts made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedpulse.llm import shingle_join


def shingles(text):
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i: i + 3]) for i in range(max(1, len(words) - 2))) if words else frozenset()


def expected(rows, percent=90):
    sets = [shingles(text) for _, text in rows]
    groups = shingle_join.Groups(len(rows))
    pairs = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and 100 * len(a & b) >= percent * len(a | b)]
    if pairs:
        groups.join(*np.array(pairs).T)
    least = {}
    for (doc_id, _), label in zip(rows, groups.label):
        least[label] = min(least.get(label, doc_id), doc_id)
    return sorted((doc_id, len(one), least[label]) for (doc_id, _), one, label in zip(rows, sets, groups.label))


def edited(words, draw, edits):
    """Changes words in place, drops some and adds some."""
    words = list(words)
    for _ in range(edits):
        at = int(draw.integers(0, len(words)))
        words[at: at + int(draw.integers(0, 2))] = [f"new{draw.integers(0, 50)}"] * int(draw.integers(0, 2))
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    """Groups of near copies on both sides of the threshold, short texts, one shared passage, exact copies, and odd texts."""
    draw = np.random.default_rng(11)
    texts = []
    for size in (4, 9, 12, 20, 21, 30, 45, 80, 200, 700):
        for _ in range(3):
            words = [f"w{k}" for k in draw.integers(0, 3000, size)]
            texts += [edited(words, draw, int(edits)) for edits in draw.integers(0, 2 + size // 20, 12)]
    shared = " ".join(f"shared{k}" for k in range(30))
    texts += [shared + " " + " ".join(f"x{k}" for k in draw.integers(0, 9000, 15)) for _ in range(40)]
    texts += [texts[40]] * 5 + [texts[50].upper(), None, "", " \n", "one", "one two", "ONE\ttwo", "one two three", "a a a a a a", "a a a", "word " * 5000]
    return list(enumerate(texts))


@pytest.mark.parametrize("part_sets", [2048, 5])
def test_components_equal_all_pairs(spark, rows, part_sets, monkeypatch):
    """With five sets a part, groups of near copies are dealt out and met in blocks."""
    monkeypatch.setattr(shingle_join, "PART_SETS", part_sets)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"node": F.lit("clash"), "keys": F.lit("clash")}).repartition(4)
    assert sorted(map(tuple, shingle_join.similar_documents(docs).collect())) == expected(rows)


def test_wider_shingles_and_lower_similarity_bounds(spark, rows):
    docs = spark.createDataFrame(rows[:150], "doc_id long, text string")
    assert sorted(map(tuple, shingle_join.similar_documents(docs, percent=80).collect())) == expected(rows[:150], 80)


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(f"w{k}" for k in range(60))
    docs = spark.createDataFrame([("b", text), ("b", text), ("b", "other words here"), (None, text), ("a", text + " end"), (None, None)], "doc_id string, text string")
    found = sorted(map(tuple, shingle_join.similar_documents(docs).collect()), key=str)
    assert found == sorted([("b", 58, "a"), ("b", 58, "a"), ("b", 1, "b"), (None, 58, "a"), ("a", 59, "a"), (None, 0, None)], key=str)


def test_tree_bounds_lose_no_pair():
    draw = np.random.default_rng(2)
    base = draw.integers(0, 1 << 63, 400).astype(np.uint64)
    sets = [np.unique(np.append(draw.permutation(base)[: int(draw.integers(330, 401))], draw.integers(0, 1 << 63, 10).astype(np.uint64))) for _ in range(300)]
    found = {(min(i, j), max(i, j)) for a, b in shingle_join.CountTree(sets, 90).candidates() for i, j in zip(a.tolist(), b.tolist())}
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(np.intersect1d(a, sets[j], assume_unique=True))
            assert 100 * both < 90 * (len(a) + len(sets[j]) - both) or (j, i) in found


def test_empty_table(spark):
    assert shingle_join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
