"""Ranked lexical search of all documents for a set of queries, part term-at-a-time and part document-at-a-time.

Documents are indexed in segments: per query term, the rows that hold it and how often. Each segment answers every
query by itself, and the best answers of all segments are merged.

Within a segment, a query's short posting lists are summed first, term by term, into accumulators. In row order these are
one more posting list, whose entries are known sums. The long lists are then read document by document, in blocks of
rows: a block's best possible score is its highest accumulator plus what each long list can add there. A block that can't
reach the results found so far is skipped in all lists at once. Blocks with the highest bounds come first, and a task
carries its results from segment to segment, so most blocks of long lists are never added up.

A document's score sums, over the query's distinct terms, weight * (10^9 tf div (1000 tf + 8 m)): tf counts the term in the
document, m grows from 10 to more with its length relative to the mean, and the weight falls with the number of documents that
hold the term. All are 64-bit integers, so scores don't depend on the order of adding.

Queries are taken in blocks of bounded size, each against all documents. Rows of queries with equal ids are one query with the terms of
all. A query without terms, or whose terms no document holds, has no results. A NULL or empty text has no terms and is never found.
Repeated documents are ranked one by one; those without an id count, but cannot be named as results. Very long texts are indexed whole. Empty tables give an empty result. Other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from feedpulse.llm.frames import checkpointed, read_documents, utf8

TOP = 10
SHORTNESS_PERCENT = 90
QUERY_BYTES = 16 << 20
SEGMENT_POSTINGS = 2_000_000
SEGMENT_ROWS = 65_536
ROWS_PER_BLOCK = 256
SHORT_SHARE = 64  # a list is short if it holds at most one of this many rows

# Letters, digits and all bytes of other scripts make terms; the rest separates them.
_FOLDED = bytes(b | 0x20 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order, A-Z in lower case."""
    return text.translate(_FOLDED).split()


class Segment(NamedTuple):
    """Posting lists of some documents: list k has the rows and counts from ``ends[k - 1]`` to ``ends[k]``."""

    sizes: np.ndarray
    codes: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    counts: np.ndarray


def build_segment(sizes: list[int], found: list[dict[int, int]]) -> Segment:
    """Inverts the counts of term codes per document."""
    rows = np.repeat(np.arange(len(found), dtype=np.int32), [len(one) for one in found])
    codes = np.fromiter((code for one in found for code in one), np.int32, len(rows))
    counts = np.fromiter((count for one in found for count in one.values()), np.int32, len(rows))
    order = np.argsort(codes, kind="stable")
    present, starts = np.unique(codes[order], return_index=True)
    return Segment(np.array(sizes, np.int64), present, np.append(starts, len(rows))[1:].astype(np.int64), rows[order], counts[order])


class Collection(NamedTuple):
    """What scores need to know of all documents: per term code a weight, and the mean length as a fraction."""

    weights: np.ndarray
    documents: int
    tokens: int


def _weights(holders: np.ndarray, documents: int) -> np.ndarray:
    return np.floor(1000 * np.log((2 * documents + 2) / (2 * holders + 1))).astype(np.int64)


class Best:
    """The highest-scoring documents of one query so far; of equal scores the smaller ids stay."""

    def __init__(self, top: int) -> None:
        self.top, self.least = top, 1
        self.scores, self.ids = np.empty(0, np.int64), None

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        if not good.any():
            return
        scores, ids = np.append(self.scores, scores[good]), ids[good] if self.ids is None else np.append(self.ids, ids[good])
        order = np.lexsort((ids, -scores))[: self.top]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.top:
            self.least = max(1, int(self.scores[-1]))


def search_segment(segment: Segment, names: list, queries: list[np.ndarray], collection: Collection, best: list[Best]) -> None:
    """Adds a segment's best documents to those of each query."""
    total = len(segment.sizes)
    missing = np.array([name is None for name in names])
    ids = np.array([next((n for n in names if n is not None), 0) if name is None else name for name in names] if missing.any() else names)
    norm = 8 * (100 - SHORTNESS_PERCENT + (SHORTNESS_PERCENT * segment.sizes * collection.documents) // max(1, collection.tokens))
    tf = segment.counts.astype(np.int64)
    share = (1_000_000_000 * tf) // (1000 * tf + norm[segment.rows])
    starts = np.append(0, segment.ends[:-1])
    added = share * np.repeat(collection.weights[segment.codes], segment.ends - starts) * ~missing[segment.rows]
    blocks = -(-total // ROWS_PER_BLOCK)
    edges = np.arange(blocks + 1) * ROWS_PER_BLOCK
    place = {code: k for k, code in enumerate(segment.codes.tolist())}
    bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block_bounds(k: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each block starts in a long list, and the most that the list adds to a row of the block."""
        if k not in bounds:
            rows, values = segment.rows[starts[k]: segment.ends[k]], added[starts[k]: segment.ends[k]]
            cuts = np.searchsorted(rows, edges)
            most = np.zeros(blocks, np.int64)
            filled = cuts[1:] > cuts[:-1]
            most[filled] = np.maximum.reduceat(values, cuts[:-1][filled])
            bounds[k] = cuts + starts[k], most
        return bounds[k]

    for query, results in zip(queries, best):
        lists = [place[code] for code in query.tolist() if code in place]
        long = [k for k in lists if (segment.ends[k] - starts[k]) * SHORT_SHARE > total]
        short = [slice(starts[k], segment.ends[k]) for k in lists if (segment.ends[k] - starts[k]) * SHORT_SHARE <= total]
        sums = np.zeros(total, np.int64)
        for part in short:
            sums[segment.rows[part]] += added[part]
        bound = np.maximum.reduceat(sums, edges[:-1]) if short else np.zeros(blocks, np.int64)
        read = [block_bounds(k) for k in long]
        for _, most in read:
            bound = bound + most
        for block in np.argsort(-bound, kind="stable").tolist():
            if bound[block] < results.least:
                break
            low = block * ROWS_PER_BLOCK
            scores = sums[low: low + ROWS_PER_BLOCK]
            for cuts, _ in read:
                part = slice(cuts[block], cuts[block + 1])
                scores[segment.rows[part] - low] += added[part]
            results.add(scores, ids[low: low + ROWS_PER_BLOCK])


def index_documents(docs: DataFrame, codes: dict[bytes, int]) -> DataFrame:
    """Segments of all documents with the posting lists of the given terms, one row each."""
    schema = T.StructType([
        T.StructField("ids", T.ArrayType(docs.schema["doc_id"].dataType)), T.StructField("sizes", T.BinaryType()),
        T.StructField("codes", T.ArrayType(T.IntegerType())), T.StructField("holders", T.ArrayType(T.LongType())),
        T.StructField("rows", T.BinaryType()), T.StructField("counts", T.BinaryType())])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sizes, found, postings = [], [], [], 0

        def row(id_type: pa.DataType) -> pa.RecordBatch:
            made = build_segment(sizes, found)
            return pa.RecordBatch.from_arrays([
                pa.array([ids], pa.list_(id_type)), pa.array([made.sizes.tobytes()]), pa.array([made.codes], pa.list_(pa.int32())),
                pa.array([np.diff(made.ends, prepend=0)], pa.list_(pa.int64())), pa.array([made.rows.tobytes()]), pa.array([made.counts.tobytes()])],
                schema.names)

        id_type = None
        for batch in batches:
            id_type = batch["doc_id"].type
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["raw"]):
                words = terms(text.as_py())
                ids.append(doc_id)
                sizes.append(len(words))
                found.append(dict(Counter([codes[word] for word in words if word in codes])))
                postings += len(found[-1])
                if postings >= SEGMENT_POSTINGS or len(ids) >= SEGMENT_ROWS:
                    yield row(id_type)
                    ids, sizes, found, postings = [], [], [], 0
        if ids:
            yield row(id_type)

    return docs.select("doc_id", utf8().alias("raw")).mapInArrow(index, schema)


def _measured(segments: DataFrame, n_codes: int) -> Collection:
    """Adds up the segments: how many documents have terms, how many terms these have, and how many hold each query term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [np.frombuffer(raw.as_py(), np.int64) for raw in batch["sizes"]]
            yield pa.RecordBatch.from_arrays([pa.array([int((s > 0).sum()) for s in sizes]), pa.array([int(s.sum()) for s in sizes])], ["documents", "tokens"])

    totals = segments.select("sizes").mapInArrow(count, "documents long, tokens long").agg(F.sum("documents"), F.sum("tokens")).first()
    holders = np.zeros(n_codes, np.int64)
    lists = segments.select(F.explode(F.arrays_zip("codes", "holders")).alias("list"))
    for code, held in lists.groupBy("list.codes").agg(F.sum("list.holders")).collect():
        holders[code] = held
    documents, tokens = totals[0] or 0, totals[1] or 0
    return Collection(_weights(holders, documents), documents, tokens)


def _search_block(docs: DataFrame, queries: DataFrame, id_field: T.StructField, top: int) -> DataFrame:
    """The best documents of each task for the queries of one block: query id, doc_id, score."""
    wanted: dict[object, set[bytes]] = {}
    for query_id, raw in queries.collect():
        wanted.setdefault(query_id, set()).update(terms(bytes(raw)))
    codes = {term: k for k, term in enumerate(sorted(set().union(*wanted.values())))}
    asked = [np.array(sorted(codes[term] for term in of), np.int32) for of in wanted.values()]
    names = list(wanted)
    segments = checkpointed(index_documents(docs, codes))
    collection = _measured(segments, len(codes))
    schema = T.StructType([id_field, docs.schema["doc_id"], T.StructField("score", T.LongType())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(top) for _ in asked]
        id_type = None
        for batch in batches:
            id_type = batch["ids"].type.value_type
            for k in range(batch.num_rows):
                ids = batch["ids"][k].as_py()
                raw = {name: np.frombuffer(batch[name][k].as_py(), kind) for name, kind in (("sizes", np.int64), ("rows", np.int32), ("counts", np.int32))}
                segment = Segment(raw["sizes"], batch["codes"][k].values.to_numpy(), batch["holders"][k].values.to_numpy().cumsum(), raw["rows"], raw["counts"])
                search_segment(segment, ids, asked, collection, best)
        for name, results in zip(names, best):
            if results.ids is not None:
                yield pa.RecordBatch.from_arrays([
                    pa.array([name] * len(results.ids), query_type), pa.array(results.ids.tolist(), id_type), pa.array(results.scores)], schema.names)

    query_type = to_arrow_type(id_field.dataType)
    return segments.mapInArrow(search, schema)


def search_documents(docs: DataFrame, queries: DataFrame, query_id: str = "item_id", top: int = TOP) -> DataFrame:
    """Per query its ``top`` best documents: query id, rank from 1, doc_id and score; of equal scores the smaller doc_id first.

    ``queries`` has the column named by ``query_id`` and text.
    """
    asked = queries.select(query_id, utf8().alias("raw"))
    blocks = 1 + (asked.agg(F.sum(F.octet_length("raw"))).first()[0] or 0) // QUERY_BYTES
    found = None
    for block in range(blocks):
        some = asked.filter(F.pmod(F.xxhash64(query_id), F.lit(blocks)) == block)
        part = _search_block(docs, some, queries.schema[query_id], top)
        found = part if found is None else found.union(part)
    order = Window.partitionBy(query_id).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select(query_id, "rank", "doc_id", "score")


def run_lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks all documents for each benchmark item, to show which texts come closest to it."""
    return search_documents(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
