"""Long passages that occur more than once, removed from every place, by bucket-pointer refinement.

Suffixes are sorted by refining buckets. Suffixes that share their first q bytes share a bucket; a bucket is refined
by the bucket identifiers of the suffixes that start q bytes later, which doubles the length that identifiers stand
for, and the refined identifiers serve the next doubling in turn: 25, 50, 100, 200 and 400 bytes. An
identifier is a 64-bit hash of what it stands for, so tasks agree on it without a common sort.

Only a few suffixes need to travel. Every 400-byte string holds 201 strings of 200 bytes; the one with the smallest
identifier stands for it. Neighbouring strings mostly share it and form a run. So equal strings lie in runs with equal keys:

1. Runs are sorted into buckets by key. A run alone in its bucket repeats nothing.
2. Within a bucket, runs with equal bytes repeat each other entirely. The other runs of a shared bucket, and one of each
   set of equal ones, are cut into cells of up to 50 neighbouring strings, at fixed distances from the key.
3. All strings of a cell share 351 bytes and lie within 449. Cells are sorted like runs, by the former into buckets and by the
   latter within; a cell whose 351 bytes stand alone repeats nothing, and one whose 449 bytes repeat repeats entirely.
   Only cells at one distance from equal keys meet, since cells of neighbouring runs can lie in the same place.
4. What is left, near the ends of repeated passages, is compared string by string.

Texts are dealt out once; each later step brings its findings to where the texts are. All tables are whole: repeats
are found at any frequency. Matches never cross documents.

A NULL or empty text has nothing to remove. Repeated rows are documents of their own, so each removes the other's text. Very
long texts are read in overlapping pieces. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.llm.frames import read_documents, shuffle_partitions, utf8

LENGTH = 400
_KEY_LENGTH = LENGTH // 2
_KEYS = LENGTH - _KEY_LENGTH + 1
PART_BYTES = 32 << 20
_PIECE = 1 << 19
_CELL = 50
_REMOVE, _REFINE, _SINGLE = 1, 2, 4

_RUN = np.dtype([("key", "u8"), ("content", "u8"), ("row", "i8"), ("start", "i8"), ("length", "i2"), ("repeats", "?")])
_TASK = np.dtype([("row", "i8"), ("start", "i8"), ("length", "i2"), ("todo", "i1")])
_PLACE = np.dtype([("id", "u8"), ("row", "i8"), ("start", "i8")])


def _combined(first: np.ndarray, later: np.ndarray) -> np.ndarray:
    """One identifier from that of a suffix and that of a later one."""
    mixed = (first ^ (first >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + later
    mixed ^= mixed >> np.uint64(29)
    return mixed * np.uint64(0xBF58476D1CE4E5B9)


def identifiers(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Identifiers of the strings of 200 and of 400 bytes that start at each byte."""
    wide = data.astype(np.uint64) + np.uint64(1)
    five = wide[:-4].copy()
    for k in range(1, 5):
        five += wide[k: len(wide) - 4 + k] << np.uint64(9 * k)
    bucket = five[:-20]
    for k in range(5, 25, 5):
        bucket = _combined(bucket, five[k: len(five) - 20 + k])
    length = 25
    while length < _KEY_LENGTH:
        bucket = _combined(bucket[:-length], bucket[length:])
        length *= 2
    return bucket, _combined(bucket[:-length], bucket[length:])


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    least, reach = values, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    return np.minimum(least[: len(values) - width + 1], least[width - reach:][: len(values) - width + 1])


def _pieces(texts: Iterable[tuple[int, bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Joins texts, or pieces of long ones, into arrays of about a piece.

    Yields the bytes, and for each part its row, its first byte's offset in the text and its bounds in the array.
    Parts of one text overlap by all but one byte of the repeat length.
    """
    parts: list[tuple[int, int, bytes]] = []
    size = 0

    def joined() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        bounds = np.cumsum([0] + [len(part) for _, _, part in parts])
        return (np.frombuffer(b"".join(part for _, _, part in parts), np.uint8), np.array([p[0] for p in parts]),
                np.array([p[1] for p in parts]), bounds)

    for row, text in texts:
        for offset in range(0, len(text) - LENGTH + 1, _PIECE):
            part = text[offset: offset + _PIECE + LENGTH - 1]
            parts.append((row, offset, part))
            size += len(part)
            if size >= _PIECE:
                yield joined()
                parts, size = [], 0
    if parts:
        yield joined()


def find_runs(texts: Iterable[tuple[int, bytes]]) -> Iterator[np.ndarray]:
    """The runs of all strings of 400 bytes in the given texts."""
    for data, rows, offsets, bounds in _pieces(texts):
        short, full = identifiers(data)
        key = _sliding_least(short, _KEYS)
        part = np.repeat(np.arange(len(rows)), np.diff(bounds))[: len(full)]
        valid = np.arange(len(full)) + LENGTH <= bounds[part + 1]
        new = np.ones(len(full), bool)
        new[1:] = (key[1:] != key[:-1]) | (part[1:] != part[:-1]) | (valid[1:] != valid[:-1])
        starts = np.flatnonzero(new)
        lengths = np.diff(np.append(starts, len(full)))
        # Only runs whose key repeats can be longer than this; cut, their first and last string cover them.
        cuts = -(-lengths // _KEYS)
        inner = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
        starts = np.repeat(starts, cuts) + inner * _KEYS
        lengths = np.minimum(np.repeat(lengths, cuts) - inner * _KEYS, _KEYS)
        kept = valid[starts]
        starts, lengths = starts[kept], lengths[kept]
        ends = starts + lengths - 1
        runs = np.empty(len(starts), _RUN)
        runs["key"], runs["row"], runs["length"] = key[starts], rows[part[starts]], lengths
        runs["content"] = _combined(_combined(full[starts], full[ends]), lengths.astype(np.uint64))
        runs["start"] = offsets[part[starts]] + starts - bounds[part[starts]]
        # A run repeats itself if its key stands in it twice.
        windows = np.lib.stride_tricks.sliding_window_view(short, _KEYS)
        for at in range(0, len(starts), 4096):
            some = slice(at, at + 4096)
            wanted = runs["key"][some, None]
            first = starts[some] + (windows[starts[some]] == wanted).argmax(axis=1)
            last = ends[some] + _KEYS - 1 - (windows[ends[some]][:, ::-1] == wanted).argmax(axis=1)
            runs["repeats"][some] = first != last
        yield runs


def sort_runs(runs: np.ndarray) -> np.ndarray:
    """What to do with each run of whole buckets: remove it, refine it, or both; others are left out.

    Where a key repeats within a run, distances from the key are ambiguous, so that bucket is refined to single strings at once.
    """
    if not len(runs):
        return np.empty(0, _TASK)
    runs = runs[np.lexsort((runs["content"], runs["key"]))]
    new_key = np.append(True, runs["key"][1:] != runs["key"][:-1])
    new_content = new_key | np.append(True, runs["content"][1:] != runs["content"][:-1])
    bucket, equal = np.cumsum(new_key) - 1, np.cumsum(new_content) - 1
    shared = np.bincount(bucket, 1 + runs["repeats"])[bucket] > 1
    copied = np.bincount(equal)[equal] > 1
    open_bucket = np.bincount(bucket, ~copied)[bucket] > 0
    finer = np.where(np.bincount(bucket, runs["repeats"])[bucket] > 0, _SINGLE, _REFINE)
    todo = np.where(copied, _REMOVE, 0) | np.where(open_bucket & new_content, finer, 0)
    kept = shared & (todo > 0)
    tasks = np.empty(int(kept.sum()), _TASK)
    for name in ("row", "start", "length"):
        tasks[name] = runs[name][kept]
    tasks["todo"] = todo[kept]
    return tasks


def _dealt(records: np.ndarray, by: np.ndarray, parts: int) -> Iterator[tuple[int, bytes]]:
    """Records as packed arrays, one for each partition that has any."""
    to = (by % np.array(parts, by.dtype)).astype(np.int64)
    order = np.argsort(to, kind="stable")
    edges = np.searchsorted(to[order], np.arange(parts + 1))
    for k in np.flatnonzero(np.diff(edges)):
        yield int(k), records[order[edges[k]: edges[k + 1]]].tobytes()


def _gathered(items: Iterable[tuple[int, bytes]], kind: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(blob for _, blob in items), kind)


def _with_texts(items: Iterable[tuple], *kinds: np.dtype) -> tuple[list[dict[int, np.ndarray]], Iterator[tuple]]:
    """Splits a partition into its findings, which come first, by row, and its texts."""
    blobs: list[list[bytes]] = [[] for _ in kinds]
    items = iter(items)
    first = []
    for item in items:
        if len(item[1]) == 3:
            first = [item[1]]
            break
        blobs[item[1][0]].append(item[1][1])
    found = []
    for parts, kind in zip(blobs, kinds):
        records = np.frombuffer(b"".join(parts), kind)
        records = records[np.argsort(records["row"], kind="stable")]
        rows, starts = np.unique(records["row"], return_index=True)
        found.append(dict(zip(rows.tolist(), np.split(records, starts[1:]))))

    def texts() -> Iterator[tuple]:
        yield from first
        for item in items:
            yield item[1]

    return found, texts()


def _positioned(texts: Iterable[tuple], tasks: dict[int, np.ndarray]) -> Iterator[tuple]:
    """For joined texts with tasks: their identifiers, the tasks, where these start, and the bounds of their texts."""
    wanted = ((row, text) for row, _, text in texts if row in tasks)
    for data, rows, offsets, bounds in _pieces(wanted):
        found = []
        for k, (row, offset) in enumerate(zip(rows.tolist(), offsets.tolist())):
            mine = tasks[row]
            mine = mine[(mine["start"] >= offset) & (mine["start"] < offset + _PIECE)]
            found.append((mine, mine["start"] - offset + bounds[k], np.full(len(mine), bounds[k]), np.full(len(mine), bounds[k + 1])))
        yield *identifiers(data), *(np.concatenate(part) for part in zip(*found))


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given sizes, the group and the number within it of each member."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)


def cut_cells(short: np.ndarray, tasks: np.ndarray, first: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Cuts runs into cells, as runs of their own whose key is what all strings of a cell share, and where that lies from the run's key."""
    windows, key_at = np.lib.stride_tricks.sliding_window_view(short, _KEYS), np.empty(len(first), np.int64)
    for at in range(0, len(first), 4096):
        key_at[at: at + 4096] = first[at: at + 4096] + windows[first[at: at + 4096]].argmin(axis=1)
    last = first + tasks["length"] - 1
    nearest, farthest = (key_at - last) // _CELL, (key_at - first) // _CELL
    run, step = _spread(farthest - nearest + 1)
    inner = key_at[run] - (nearest[run] + step) * _CELL  # the last start in the whole cell
    outer = inner - _CELL + 1
    begin, end = np.maximum(first[run], outer), np.minimum(last[run], inner)
    cells = np.empty(len(run), _RUN)
    cells["row"], cells["start"], cells["length"] = tasks["row"][run], tasks["start"][run] + begin - first[run], end - begin + 1
    cells["repeats"] = False
    place = short[key_at[run]] + (nearest[run] + step).astype(np.uint64)
    cells["key"] = _combined(_combined(short[inner], short[inner + LENGTH - _CELL + 1 - _KEY_LENGTH]), place)
    whole = (outer >= low[run]) & (inner + LENGTH <= high[run])
    alone = _combined(cells["key"] + cells["row"].astype(np.uint64), cells["start"].astype(np.uint64))
    at = np.where(whole, outer, 0)
    around = _combined(_combined(short[at], short[np.where(whole, outer + _KEY_LENGTH, 0)]), short[np.where(whole, inner + _KEY_LENGTH, 0)])
    cells["content"] = np.where(whole, around, alone)
    return cells


def _cells(items: Iterable[tuple], parts: int) -> Iterator[tuple[int, bytes]]:
    (tasks,), texts = _with_texts(items, _TASK)
    tasks = {row: some for row, mine in tasks.items() if len(some := mine[mine["todo"] & _REFINE > 0])}
    for short, _, *runs in _positioned(texts, tasks):
        cells = cut_cells(short, *runs)
        yield from _dealt(cells, cells["key"] >> np.uint64(8), parts)


def _singles(items: Iterable[tuple], parts: int) -> Iterator[tuple[int, bytes]]:
    """Identifiers of the single strings in runs with ambiguous keys and in cells to refine."""
    (runs, cells), texts = _with_texts(items, _TASK, _TASK)
    chosen = [{row: some for row, mine in found.items() if len(some := mine[mine["todo"] & todo > 0])}
              for found, todo in ((runs, _SINGLE), (cells, _REFINE))]
    tasks = {row: np.concatenate([found[row] for found in chosen if row in found]) for row in chosen[0].keys() | chosen[1].keys()}
    for _, full, some, first, _, _ in _positioned(texts, tasks):
        run, step = _spread(some["length"].astype(np.int64))
        places = np.empty(len(run), _PLACE)
        places["id"], places["row"], places["start"] = full[first[run] + step], some["row"][run], some["start"][run] + step
        yield from _dealt(places, places["id"] >> np.uint64(8), parts)


def _repeated(items: Iterable[tuple[int, bytes]], parts: int) -> Iterator[tuple[int, tuple[int, bytes]]]:
    places = _gathered(items, _PLACE)
    _, which, counts = np.unique(places["id"], return_inverse=True, return_counts=True)
    places = places[counts[which] > 1]
    tasks = np.empty(len(places), _TASK)
    tasks["row"], tasks["start"], tasks["length"], tasks["todo"] = places["row"], places["start"], 1, _REMOVE
    for part, blob in _dealt(tasks, tasks["row"], parts):
        yield part, (2, blob)


def _kept(text: bytes, removed: list[np.ndarray]) -> tuple[bytes, int]:
    """The text without the strings that start in the given runs, and the number of removed stretches."""
    edges = np.zeros(len(text) + 1, np.int32)
    for runs in removed:
        np.add.at(edges, runs["start"], 1)
        np.add.at(edges, runs["start"] + runs["length"] - 1 + LENGTH, -1)
    gone = np.cumsum(edges[:-1]) > 0
    spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), spans


def _cleaned(items: Iterable[tuple]) -> Iterator[tuple]:
    found, texts = _with_texts(items, _TASK, _TASK, _TASK)
    for row, doc_id, text in texts:
        removed = [runs[runs["todo"] & _REMOVE > 0] for part in found if (runs := part.get(row)) is not None]
        kept, spans = _kept(text, removed) if removed else (text, 0)
        yield doc_id, kept, len(text), spans


def remove_repeats(docs: DataFrame) -> tuple[RDD, T.DataType]:
    """Per document (doc_id, remaining bytes, bytes before, removed stretches), and the type of doc_id."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(shuffle_partitions(docs.sparkSession), size // PART_BYTES)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", utf8().alias("raw"))
    texts = rows.rdd.map(lambda r: (r[0] % parts, (r[0], r[1], bytes(r[2])))).partitionBy(parts)

    def sorted_out(runs: RDD, level: int) -> RDD:
        """Sends runs to their buckets, and what to do with them back to their texts."""
        def sort(items: Iterable[tuple[int, bytes]]) -> Iterator[tuple[int, tuple[int, bytes]]]:
            tasks = sort_runs(_gathered(items, _RUN))
            for part, blob in _dealt(tasks, tasks["row"], parts):
                yield part, (level, blob)
        return runs.partitionBy(parts).mapPartitions(sort).partitionBy(parts)

    runs = sorted_out(texts.mapPartitions(lambda items: (
        dealt for some in find_runs((row, text) for _, (row, _, text) in items) for dealt in _dealt(some, some["key"] >> np.uint64(8), parts))), 0)
    cells = sorted_out(runs.union(texts).mapPartitions(lambda items: _cells(items, parts)), 1)
    singles = runs.union(cells).union(texts).mapPartitions(lambda items: _singles(items, parts)).partitionBy(parts)
    hits = singles.mapPartitions(lambda items: _repeated(items, parts)).partitionBy(parts)
    return runs.union(cells).union(hits).union(texts).mapPartitions(_cleaned), docs.schema["doc_id"].dataType


def summarize_repeats(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans and the SHA-256 of the remaining bytes."""
    cleaned, id_type = remove_repeats(docs)
    schema = T.StructType([T.StructField("doc_id", id_type), T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()),
                           T.StructField("n_spans", T.LongType()), T.StructField("kept_sha256", T.StringType())])
    rows = cleaned.map(lambda r: (r[0], r[2], r[2] - len(r[1]), r[3], hashlib.sha256(r[1]).hexdigest()))
    return docs.sparkSession.createDataFrame(rows, schema)


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Removes long repeated passages from every document and tells what is left."""
    return summarize_repeats(read_documents(spark, data_dir))
