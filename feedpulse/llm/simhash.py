"""SimHash near-duplicates, linked exactly through vantage-point trees.

A text's fingerprint has one bit per majority among the hashes of its word shingles. Two fingerprints link
when few bits differ; chains of links form a component.

Equal fingerprints collapse first, so copies cost nothing. The distinct ones are cut into shards by a
vantage-point tree: each inner node has a vantage fingerprint and a radius, and sends what lies inside the
radius one way and the rest the other. By the triangle inequality a partner of an inner fingerprint can only lie
outside if the inner one is within the link distance of the boundary; just those visit the outer side too.
The tree's shape comes from a bounded sample (``SAMPLE``); every fingerprint is routed, so links are exact.
Within a shard the same bounds prune the search, ring by ring. A region too dense to be cut is dealt out in blocks.

A shard returns a spanning forest, not its pairs, and the forests are joined by star contraction.

A NULL or empty text has fingerprint zero and links like any other. Repeated rows share a component. NULL ids keep
their row but name no component. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.frames import checkpointed, read_documents, utf8

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SAMPLE = 16_384
SHARD_ROWS = 16_384
_BLOCK = 65_536
_CELLS = 1 << 20


def fingerprint(raw: bytes, width: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text: A-Z in lower case, words split at ASCII white space."""
    words = raw.lower().split()
    if not words:
        return 0
    total, ones = max(1, len(words) - width + 1), np.zeros(64, np.int64)
    for start in range(0, total, _BLOCK):
        part = words[start: start + _BLOCK + width - 1]
        count = min(_BLOCK, total - start)
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(part[i: i + width]), 42) for i in range(count)), np.uint64, count)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def fingerprint_column(width: int = SHINGLE_WORDS, column: str = "text"):
    """The fingerprint as a signed long."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(raw, width) for raw in texts], np.uint64).view(np.int64))
    return of(utf8(column))


def distance(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    return np.bitwise_count(a ^ b)


@dataclass
class Leaf:
    shard: int
    blocks: int


@dataclass
class Node:
    vantage: np.uint64
    radius: int
    inner: Node | Leaf
    outer: Node | Leaf


def build_tree(sample: np.ndarray, total: int, reach: int, shard_rows: int = SHARD_ROWS) -> Node | Leaf:
    """A tree whose leaves hold about ``shard_rows`` of ``total`` fingerprints, judged by a sample of them.

    Of some vantage points and radii, a node takes those that leave the fewest comparisons.
    """
    weight, next_shard = total / max(1, len(sample)), 0

    def leaf(size: float) -> Leaf:
        nonlocal next_shard
        blocks = max(1, round(size / shard_rows))
        blocks = blocks if blocks > 1 else 1
        made = Leaf(next_shard, blocks)
        next_shard += blocks * (blocks - 1) // 2 if blocks > 1 else 1
        return made

    def grow(points: np.ndarray) -> Node | Leaf:
        size = len(points) * weight
        if size <= 1.5 * shard_rows or len(points) < 16:
            return leaf(size)
        best = None
        for vantage in points[:: max(1, len(points) // 16)][:16]:
            counts = np.bincount(distance(points, vantage), minlength=66).cumsum()
            for radius in range(64):
                inner, visitors = counts[radius], counts[radius] - (counts[radius - reach] if radius >= reach else 0)
                outer = len(points) - inner
                if min(inner, outer) >= 0.1 * len(points):
                    cost = inner ** 2 / 2 + outer ** 2 / 2 + float(visitors) * outer
                    if best is None or cost < best[0]:
                        best = cost, vantage, radius
        if best is None or best[0] > 0.95 * len(points) ** 2 / 2:
            return leaf(size)
        near = distance(points, best[1]) <= best[2]
        return Node(best[1], best[2], grow(points[near]), grow(points[~near]))

    return grow(sample)


def route(tree: Node | Leaf, points: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray, bool]]:
    """Yields (shard, rows, are_home): each row once as home, and as a visitor wherever a partner's home may be."""
    stack = [(tree, np.arange(len(points)), True)]
    while stack:
        node, rows, home = stack.pop()
        if not len(rows):
            continue
        if isinstance(node, Leaf):
            yield from _deal(node, points, rows, home)
            continue
        away = distance(points[rows], node.vantage).astype(int)
        if home:
            stack += [(node.inner, rows[away <= node.radius], True), (node.outer, rows[away > node.radius], True),
                      (node.outer, rows[(away <= node.radius) & (away + reach > node.radius)], False)]
        else:
            stack += [(node.inner, rows[away - reach <= node.radius], False), (node.outer, rows[away + reach > node.radius], False)]


def _deal(leaf: Leaf, points: np.ndarray, rows: np.ndarray, home: bool) -> Iterator[tuple[int, np.ndarray, bool]]:
    """A dense leaf's rows meet in one shard per pair of blocks; visitors see each block at least once."""
    if leaf.blocks == 1:
        yield leaf.shard, rows, home
        return
    block = (points[rows] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(leaf.blocks)
    shard = leaf.shard
    for a in range(leaf.blocks):
        for b in range(a + 1, leaf.blocks):
            if home:
                yield shard, rows[(block == a) | (block == b)], True
            elif (a % 2 == 0 and b == a + 1) or (b == leaf.blocks - 1 and a == b - 1):
                yield shard, rows, False
            shard += 1


class Groups:
    """Connected groups of row numbers, labelled by the smallest."""

    def __init__(self, size: int) -> None:
        self.label = np.arange(size)

    def join(self, i: np.ndarray, j: np.ndarray) -> None:
        while True:
            a, b = self.label[i], self.label[j]
            apart = a != b
            if not apart.any():
                return
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(self.label, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(self.label, up := self.label[self.label]):
                self.label = up


def link_within(points: np.ndarray, homes: int, reach: int) -> np.ndarray:
    """Group labels of a shard. The first ``homes`` points are at home; visitors are only compared with those."""
    groups = Groups(len(points))

    def compare(a: np.ndarray, b: np.ndarray) -> None:
        step = max(1, _CELLS // len(b))
        for start in range(0, len(a), step):
            part = a[start: start + step]
            i, j = np.nonzero(distance(points[part][:, None], points[b][None, :]) <= reach)
            groups.join(part[i], b[j])

    def search(a: np.ndarray, b: np.ndarray, depth: int) -> None:
        if not len(a) or not len(b):
            return
        if depth == 0 or len(a) * len(b) < _CELLS // 4:
            compare(a, b)
            return
        vantage = points[b[len(b) // 2]]
        far_a, far_b = distance(points[a], vantage).astype(int), distance(points[b], vantage).astype(int)
        b = b[np.argsort(far_b, kind="stable")]
        edges = np.searchsorted(np.sort(far_b), np.arange(-reach, 66 + reach))
        for ring in np.unique(far_a):
            search(a[far_a == ring], b[edges[ring]: edges[ring + 2 * reach + 1]], depth - 1)

    search(np.arange(len(points)), np.arange(homes), 3)
    return groups.label


def forest(distinct: DataFrame, reach: int = MAX_DISTANCE, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Links (a, b) that join exactly what chains of links join. ``distinct`` has one row per ``fingerprint``."""
    sample = distinct.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).collect()
    tree = build_tree(np.array([r[0] for r in sample], np.int64).view(np.uint64), distinct.count(), reach, shard_rows)

    def to_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for shard, rows, home in route(tree, values.view(np.uint64), reach):
                yield pd.DataFrame({"shard": shard, "fingerprint": values[rows], "home": home})

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        home = shard["home"].to_numpy()
        order = np.argsort(~home, kind="stable")
        values = shard["fingerprint"].to_numpy()[order]
        label = link_within(values.view(np.uint64), int(home.sum()), reach)
        linked = label != np.arange(len(label))
        return pd.DataFrame({"a": values[linked], "b": values[label[linked]]})

    shards = distinct.select("fingerprint").mapInPandas(to_shards, "shard long, fingerprint long, home boolean")
    return shards.groupBy("shard").applyInPandas(link, "a long, b long").filter("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(member, root) for every linked value but the roots, by alternating large-star and small-star contraction."""
    def ordered(frame: DataFrame) -> DataFrame:
        return frame.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()

    def state(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    links = checkpointed(ordered(links))
    before, now = None, state(links)
    while now != before and now[0]:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")).withColumnRenamed("a", "hub")
        large = ordered(both.filter("b > a").join(least, F.col("a") == F.col("hub")).select(F.col("b").alias("a"), F.col("low").alias("b")))
        lowest = large.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "hub")
        small = large.join(lowest, F.col("a") == F.col("hub")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = checkpointed(ordered(small.union(lowest.select(F.col("hub").alias("a"), F.col("low").alias("b")))))
        before, now = now, state(links)
    return links.select(F.col("a").alias("member"), F.col("b").alias("root"))


def _rooted(prints: DataFrame, max_distance: int) -> DataFrame:
    """Per distinct fingerprint: its smallest doc_id as first_id, and the root of its component."""
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = components(forest(distinct, max_distance))
    return (distinct.join(roots, F.col("fingerprint") == F.col("member"), "left")
            .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Per row: doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id that links reach."""
    prints = checkpointed(docs.select("doc_id", fingerprint_column(shingle_words).alias("fingerprint")))
    placed = _rooted(prints, max_distance)
    ids = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = placed.join(ids, "root").select(F.col("fingerprint").alias("of"), "component_id")
    return prints.join(named, F.col("fingerprint") == F.col("of")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents without near-duplicates: of each component the row with the smallest doc_id, all columns unchanged.

    Of rows of a component that repeat this doc_id, one stays; unrelated texts with one doc_id all stay. Rows with a NULL
    doc_id cannot be named, so none is removed.
    """
    text_key = F.xxhash64(F.coalesce("text", F.lit("")))
    prints = checkpointed(docs.select("doc_id", text_key.alias("text_key"), fingerprint_column(shingle_words).alias("fingerprint")))
    placed = checkpointed(_rooted(prints, max_distance))
    ids = placed.groupBy("root").agg(F.min("first_id").alias("__first"))
    homes = placed.join(ids, "root").filter("first_id = __first").select(F.col("fingerprint").alias("of"), "root", "__first")
    first = prints.join(homes, (F.col("fingerprint") == F.col("of")) & (F.col("doc_id") == F.col("__first"))).groupBy(
        "root", "__first").agg(F.min("text_key").alias("__kept"))
    named = docs.withColumn("__key", text_key).join(
        first, (F.col("doc_id") == F.col("__first")) & (F.col("__key") == F.col("__kept")), "left_semi")
    named = named.dropDuplicates(["doc_id", "__key"]).drop("__key")
    return named.unionByName(docs.filter("doc_id IS NULL"))


def run_simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints every document and names its component of near-duplicates."""
    return near_duplicates(read_documents(spark, data_dir))
