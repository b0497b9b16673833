"""Fill-in-middle arrangements against a plain string version, on texts made up for the tests."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from feedpulse.llm import fill_in_middle

TEXTS = ["", None, "a", "one two  three", "déjà vu\n日本 x9", "has <M> inside", "\x00\t", "word " * 20_000, "<", "<P", "A1b2C3" * 7]


@pytest.fixture(scope="module")
def docs(spark):
    """Every text under many ids, a repeated row, a NULL id and a column named like one of the results."""
    rows = [(k, TEXTS[k % len(TEXTS)]) for k in range(220)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id here"), (1 << 60, "long id")], "doc_id long, text string").withColumn("form", F.lit("clash"))


def expected(doc_id, text):
    text = text or ""
    spelled = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(spelled[k: k + 8], 16) for k in (0, 8, 16, 24)]
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_digests_equal_plain_strings(docs):
    texts = docs.select("doc_id", "text").collect()
    found = fill_in_middle.summarize_arrangements(docs).collect()
    assert len(found) == len(texts)

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    wanted = sorted(((doc_id, *expected(doc_id, text)[:4], sha(expected(doc_id, text)[4]), sha(text or "")) for doc_id, text in texts), key=str)
    assert sorted(map(tuple, found), key=str) == wanted
    assert {row["form"] for row in found} == {"plain", "psm", "spm"}


def test_texts_survive_the_round_trip(docs):
    arranged = fill_in_middle.fill_in_middle(docs)
    assert arranged.columns == docs.columns
    for row in arranged.collect():
        assert row["form"] != "clash"
    restored = fill_in_middle.restore_documents(arranged)
    assert sorted(map(tuple, restored.collect()), key=str) == sorted(((i, t or "") for i, t in docs.select("doc_id", "text").collect()), key=str)


def test_cutting_splits_only_the_piece_at_the_offset():
    pieces = [fill_in_middle.Piece(b"abcdef", 1, 4), fill_in_middle.Piece(b"xyz", 0, 3)]
    for offset in range(7):
        before, after = fill_in_middle.cut(pieces, offset)
        assert b"".join(fill_in_middle.stream(before)) == b"bcdxyz"[:offset] and b"".join(fill_in_middle.stream(after)) == b"bcdxyz"[offset:]


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert fill_in_middle.summarize_arrangements(none).count() == fill_in_middle.fill_in_middle(none).count() == 0
