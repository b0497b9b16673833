"""Lexical search against scores computed text by text, on documents made up for the tests."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedpulse.llm import lexical_search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def expected(docs, queries, top=10):
    split = {doc_id: terms(text) for doc_id, text in docs}
    n, length = sum(map(bool, split.values())), sum(map(len, split.values()))
    holders = Counter(term for found in split.values() for term in set(found))
    results = []
    for query_id, text in queries:
        scored = []
        for doc_id, found in split.items():
            counts = Counter(found)
            m = 10 + 90 * len(found) * n // max(1, length)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                        for t in set(terms(text)) if counts[t])
            scored += [(-score, doc_id)] if score else []
        results += [(query_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return sorted(results)


@pytest.fixture(scope="module")
def texts():
    """Words from very common to rare, copies, which tie, a very long text, and texts without terms."""
    draw = np.random.default_rng(5)
    words = [f"w{k}" if k % 3 else f"Wé{k}日" for k in range(400)]
    made = [" ".join(words[k] for k in np.minimum(draw.zipf(1.3, int(draw.integers(1, 80))) - 1, 399)) for _ in range(900)]
    return list(enumerate([*made, *made[:40], made[3] * 3000, None, "", "?! ...", "İstanbul w1-w2_W3\x7fw4"]))


@pytest.fixture(scope="module")
def queries(texts):
    return [*((k, texts[k * 7][1]) for k in range(60)), (90, None), (91, ""), (92, "nowhere"), (93, "w1 w1 W1 w399"), (94, "w1")]


@pytest.mark.parametrize("rows, block", [(65_536, 256), (100, 8)])
def test_results_equal_scores_text_by_text(spark, texts, queries, rows, block, monkeypatch):
    monkeypatch.setattr(lexical_search, "SEGMENT_ROWS", rows)
    monkeypatch.setattr(lexical_search, "ROWS_PER_BLOCK", block)
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumns({"score": F.lit("clash"), "rank": F.lit("clash")}).repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    assert sorted(map(tuple, lexical_search.search_documents(docs, asked).collect())) == expected(texts, queries)


def test_blocks_of_queries_and_text_ids(spark, texts, queries, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 4000)
    named = [(f"d{doc_id:04}", text) for doc_id, text in texts[:200]]
    docs = spark.createDataFrame([*named, (None, "w1 w2")], "doc_id string, text string")
    asked = spark.createDataFrame([(f"q{k}", text) for k, text in queries], "item_id string, text string")
    found = sorted(map(tuple, lexical_search.search_documents(docs, asked, top=3).collect()))
    counted = expected([*named, ("zzz", "w1 w2")], [(f"q{k}", text) for k, text in queries], top=4)
    left = [row for row in counted if row[2] != "zzz"]
    assert [(q, d, s) for q, r, d, s in found] == [(q, d, s) for q in sorted({row[0] for row in left}) for _, _, d, s in [row for row in left if row[0] == q][:3]]


def test_queries_with_one_id_are_one_query(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "a"), (3, "c")], "doc_id long, text string")
    asked = spark.createDataFrame([(7, "a"), (7, "b"), (7, "a"), (None, "c")], "item_id long, text string")
    found = sorted(((r["item_id"], r["rank"], r["doc_id"]) for r in lexical_search.search_documents(docs, asked).collect()), key=str)
    assert found == [(7, 1, 1), (7, 2, 2), (None, 1, 3)]


def test_empty_tables(spark):
    none, some = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "doc_id long, text string")
    for docs, asked in ((none, some), (some, none), (none, none)):
        assert lexical_search.search_documents(docs, asked.withColumnRenamed("doc_id", "item_id")).count() == 0
