"""Fill-in-middle examples from documents, by a piece table.

A document is a list of descriptors, each a stretch of an immutable buffer: one buffer is the text, the other holds the
sentinels. Cutting a document splits descriptors, and an arrangement permutes them and puts sentinels between; no text
is copied until the result is written or hashed, piece by piece. The inverse permutation restores the text from the
arranged document alone.

A text is cut at two random units, where a unit is a run of A-Z in either case or any other single character. So words
stay whole. The draws come from a hash of the document's id and a seed: reruns agree, wherever a document is computed.
Some documents stay plain, and so do empty texts and those that contain a sentinel, which could not be restored.

A NULL text counts as empty. A NULL id draws like an empty one. Repeated rows are arranged alike. Very long texts are cut
whole; a task holds a few copies of its largest text. An empty table gives an empty result. Other columns are ignored or kept as they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.llm.frames import read_documents, utf8

SEED = 1
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
SENTINELS = (b"<P>", b"<S>", b"<M>")
PREFIX, SUFFIX, MIDDLE = range(3)
PLAIN = "plain"
# The parts of a document in the order of each form; each follows its own sentinel.
FORMS = {
    "psm": (PREFIX, SUFFIX, MIDDLE),
    "spm": (SUFFIX, PREFIX, MIDDLE),
}
TEXT_ORDER = (PREFIX, MIDDLE, SUFFIX)


class Piece(NamedTuple):
    """A stretch of a buffer, in bytes."""

    buffer: bytes
    start: int
    end: int


def stream(pieces: Iterable[Piece]) -> Iterator[memoryview]:
    """The bytes of the pieces, without copies."""
    for buffer, start, end in pieces:
        yield memoryview(buffer)[start:end]


def digest(pieces: Iterable[Piece]) -> str:
    """SHA-256 of what the pieces spell, as lowercase hex."""
    total = hashlib.sha256()
    for part in stream(pieces):
        total.update(part)
    return total.hexdigest()


def cut(pieces: list[Piece], offset: int) -> tuple[list[Piece], list[Piece]]:
    """The pieces before and after an offset; the one that holds it is split."""
    before: list[Piece] = []
    for k, piece in enumerate(pieces):
        size = piece.end - piece.start
        if offset < size:
            middle = piece.start + offset
            return before + [piece._replace(end=middle)] * (offset > 0), [piece._replace(start=middle)] + pieces[k + 1:]
        before.append(piece)
        offset -= size
    return before, []


def units(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where units and where characters start in a UTF-8 text: byte offsets, and a flag per byte."""
    data = np.frombuffer(text, np.uint8)
    letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z")) & (data < 0x80)
    character = (data & 0xC0) != 0x80
    inner = letter.copy()
    inner[1:] &= letter[:-1]
    inner[:1] = False
    return np.flatnonzero(character & ~inner), character


def draws(doc_id: object, seed: int) -> list[int]:
    """Four 32-bit numbers that a document's id and the seed fix."""
    spelled = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(spelled[k: k + 8], 16) for k in range(0, 32, 8)]


class Arranged(NamedTuple):
    units: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None
    pieces: list[Piece]


def arrange(text: bytes, doc_id: object, seed: int = SEED, plain_percent: int = PLAIN_PERCENT,
            suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> Arranged:
    """Cuts a text in three and puts the parts in the order of the form that the draws choose."""
    starts, character = units(text)
    n, whole = len(starts), [Piece(text, 0, len(text))]
    first, second, is_plain, is_suffix_first = draws(doc_id, seed)
    if not text or any(mark in text for mark in SENTINELS) or is_plain % 100 >= 100 - plain_percent:
        return Arranged(n, PLAIN, None, None, whole)
    ends = np.append(starts, len(text))
    low, high = (int(ends[k]) for k in sorted((first % (n + 1), second % (n + 1))))
    rest, suffix = cut(whole, high)
    prefix, middle = cut(rest, low)
    parts = {PREFIX: prefix, MIDDLE: middle, SUFFIX: suffix}
    form = "spm" if is_suffix_first % 100 < suffix_first_percent else "psm"
    pieces = [piece for part in FORMS[form] for piece in (Piece(SENTINELS[part], 0, len(SENTINELS[part])), *parts[part])]
    return Arranged(n, form, int(character[:low].sum()), int(character[low:high].sum()), pieces)


def restore(arranged: bytes, form: str) -> list[Piece]:
    """The original text as pieces of the arranged document, by the inverse permutation of its form."""
    if form == PLAIN:
        return [Piece(arranged, 0, len(arranged))]
    order = FORMS[form]
    marks = [arranged.index(SENTINELS[part]) for part in order] + [len(arranged)]
    parts = {part: Piece(arranged, at + len(SENTINELS[part]), end) for part, at, end in zip(order, marks, marks[1:])}
    return [parts[part] for part in TEXT_ORDER]


def _text(pieces: Iterable[Piece]) -> bytes:
    return b"".join(stream(pieces))


def fill_in_middle(docs: DataFrame, seed: int = SEED, plain_percent: int = PLAIN_PERCENT,
                   suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """The documents with arranged texts, and their form in the column ``form``, which replaces one of that name."""
    @F.pandas_udf("text string, form string")
    def arranged(ids: pd.Series, texts: pd.Series) -> pd.DataFrame:
        made = [arrange(text, doc_id, seed, plain_percent, suffix_first_percent) for doc_id, text in zip(ids, texts)]
        return pd.DataFrame({"text": [_text(one.pieces).decode() for one in made], "form": [one.form for one in made]})

    made = docs.withColumn("__arranged", arranged(F.col("doc_id").cast("string"), utf8()))
    return made.withColumns({"text": F.col("__arranged.text"), "form": F.col("__arranged.form")}).drop("__arranged")


def restore_documents(arranged: DataFrame) -> DataFrame:
    """The documents of ``fill_in_middle`` with their original texts, from text and form alone; ``form`` is dropped."""
    @F.pandas_udf("string")
    def restored(texts: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([_text(restore(text, form)).decode() for text, form in zip(texts, forms)], dtype=object)

    return arranged.withColumn("text", restored(utf8(), F.col("form"))).drop("form")


def summarize_arrangements(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, units, form, lengths of prefix and middle, and digests of the arranged and the restored text."""
    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(
        "n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string").fields])

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for spelled, text in zip(batch["spelled"], batch["raw"]):
                one = arrange(text.as_py(), spelled.as_py())
                rows.append((one.units, one.form, one.prefix_chars, one.middle_chars, digest(one.pieces), digest(restore(_text(one.pieces), one.form))))
            types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
            columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], schema.names)

    return docs.select("doc_id", F.col("doc_id").cast("string").alias("spelled"), utf8().alias("raw")).mapInArrow(summarize, schema)


def run_fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arranges every document for fill-in-middle training and proves that each can be restored."""
    return summarize_arrangements(read_documents(spark, data_dir))
