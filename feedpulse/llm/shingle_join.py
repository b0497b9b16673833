"""Documents that share most of their word n-grams, linked exactly through R-trees of count vectors.

A document is the set of its distinct word shingles. Two sets link when their overlap is at least a given share of their union;
chains of links form a component. Shingles are hashed into groups. How many shingles a set has in each group is its
count vector, a point. Two sets can't overlap by more than the sum, over the groups, of the smaller count. An R-tree keeps the
points in boxes, the same bound on two boxes' upper corners prunes whole branches, and pairs that survive are verified on the sets.

Points of ordinary texts all lie about equally far apart, so boxes alone can't deal a corpus to tasks: nearly every document would
visit nearly every box. Documents therefore meet by parts of their sets first. Sets that link differ in few shingles. Cut by hash
into more bands than that, some bands must be equal. So sets with an equal band form a group, named by its least member, the pivot, and
each pivot's documents get a tree. Bands hold several shingles each, so that a passage many documents share brings none together by
itself. A pivot with too many documents for one task deals them out in parts, with the pivot in each. Then documents
that did not join the pivot's component meet all parts, in blocks. So no link is lost at any size.

Equal sets collapse first, so copies cost nothing. A tree returns a spanning forest, not its pairs.

With fewer words than a shingle has, the whole sequence is one shingle. A NULL or empty text, or one without words, has an empty set, linked with
nothing. Repeated rows share a component. Rows without an id keep their row but name no component. Very long texts are read whole; a task
holds the sets of some. An empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.llm.frames import checkpointed, read_documents, utf8
from feedpulse.llm.simhash import Groups, components

SHINGLE_WORDS = 3
PERCENT = 90
GROUPS = 256
PART_SETS = 2048
PART_SHINGLES = 8_000_000
_FAN = 8
_PAIRS = 1 << 15
_SPARE_BANDS = 3
_GROWTH = 1.5


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for arrays this small, faster than hashing them."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def shingle_set(raw: bytes, width: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted distinct hashes of a text's shingles."""
    words = raw.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    joined = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        joined = _mixed(joined + hashes[k: len(hashes) - width + 1 + k])
    return distinct(joined)


def _level_starts() -> np.ndarray:
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(max(starts[-1] + 1, int(starts[-1] * _GROWTH)))
    return np.array(starts)


# The smallest set size of each level; levels grow by a constant factor.
_STARTS = _level_starts()


def levels(size: int, percent: int) -> Iterator[tuple[int, int]]:
    """The levels in which a set of this size may meet a partner, each with its number of bands.

    Linked sets share the level of the smaller one. A level has more bands than linked sets in it can differ in shingles; where they
    can't differ at all, there is none.
    """
    own, lower = np.searchsorted(_STARTS, [size, -(-size * percent // 100)], side="right").tolist()
    for level in {own, lower}:
        largest = int(_STARTS[level]) - 1
        differing = (largest + largest * 100 // percent) * (100 - percent) // (100 + percent)
        if differing:
            yield level, differing + 1 + _SPARE_BANDS


def band_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """One key per band of a set, equal where the band's shingles are.

    Linked sets have more equal bands than ``_SPARE_BANDS``. So sets with few empty bands need no keys for these.
    """
    keys = []
    for level, bands in levels(len(shingles), percent) if len(shingles) else ():
        band = (shingles % np.uint64(bands)).astype(np.int64)
        content = np.zeros(bands, np.uint64)
        np.add.at(content, band, _mixed(shingles))
        filled = np.bincount(band, minlength=bands) > 0
        named = _mixed(content + np.uint64(level << 40) + np.arange(bands, dtype=np.uint64))
        keys.append(named[filled] if bands - filled.sum() <= _SPARE_BANDS else named)
    return np.concatenate(keys).view(np.int64) if keys else np.empty(0, np.int64)


def set_key(shingles: np.ndarray) -> int:
    """A name for a set of shingles."""
    return int(_mixed(_mixed(shingles ^ np.uint64(0x9E3779B97F4A7C15)).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


class CountTree:
    """An R-tree of count vectors, packed level by level: ``corners[0]`` are the points, each later level bounds ``_FAN`` of the one before."""

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        self.percent = percent
        sizes = np.array([len(one) for one in sets])
        counts = np.stack([np.bincount((one >> np.uint64(56)).astype(np.int64), minlength=GROUPS) for one in sets])
        counts = counts.astype(np.min_scalar_type(int(counts.max())))
        self.order = self._packed(sizes, counts)
        self.corners, self.least = [counts[self.order]], [sizes[self.order]]
        while len(self.least[-1]) > 1:
            starts = np.arange(0, len(self.least[-1]), _FAN)
            self.corners.append(np.maximum.reduceat(self.corners[-1], starts, axis=0))
            self.least.append(np.minimum.reduceat(self.least[-1], starts))

    @staticmethod
    def _packed(sizes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """An order in which neighbours are close: split by size, then by the widest coordinate, again and again."""
        done, todo = [], [np.argsort(sizes, kind="stable")]
        while todo:
            rows = todo.pop()
            if len(rows) <= _FAN:
                done.append(rows)
                continue
            if len(rows) < len(sizes):
                some = counts[rows]
                rows = rows[np.argsort(some[:, (some.max(axis=0) - some.min(axis=0)).argmax()], kind="stable")]
            half = -(-len(rows) // 2 // _FAN) * _FAN
            todo += [rows[half:], rows[:half]]
        return np.concatenate(done)

    def may_link(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether any sets below the nodes a and b can link: the summed smaller counts must reach the overlap that linked sets need."""
        overlap = np.minimum(self.corners[level][a], self.corners[level][b]).sum(axis=1, dtype=np.int64)
        return overlap * (100 + self.percent) >= self.percent * (self.least[level][a] + self.least[level][b])

    def candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of sets that survive the bounds, in batches."""
        root = np.zeros(1, np.int64)
        stack = [(len(self.least) - 1, root, root)]
        while stack:
            level, a, b = stack.pop()
            if len(a) > _PAIRS:
                stack += [(level, a[_PAIRS:], b[_PAIRS:]), (level, a[:_PAIRS], b[:_PAIRS])]
                continue
            near = self.may_link(level, a, b)
            a, b = a[near], b[near]
            if level == 0:
                yield self.order[a], self.order[b]
                continue
            step = np.arange(_FAN)
            left = np.repeat(a[:, None] * _FAN + step, _FAN, axis=1).ravel()
            right = np.tile(b[:, None] * _FAN + step, (1, _FAN)).ravel()
            size = len(self.least[level - 1])
            real = (left < size) & (right < size) & ((left < right) | ((left == right) & (level > 1)))
            stack.append((level - 1, left[real], right[real]))


def link_sets(sets: list[np.ndarray], labels: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Group labels of sets that chains of links join. Sets with equal ``labels`` are joined already."""
    groups = Groups(len(sets))
    _, first, which = np.unique(labels, return_index=True, return_inverse=True)
    groups.join(np.arange(len(sets)), first[which])
    sizes = np.array([len(one) for one in sets])

    def verify(hub: int, others: np.ndarray) -> None:
        edges = np.append(0, np.cumsum(sizes[others]))
        joined = np.concatenate([sets[k] for k in others])
        at = np.minimum(np.searchsorted(sets[hub], joined), sizes[hub] - 1)
        overlap = np.add.reduceat((sets[hub][at] == joined).astype(np.int64), edges[:-1])
        linked = others[100 * overlap >= percent * (sizes[hub] + sizes[others] - overlap)]
        groups.join(np.full(len(linked), hub), linked)

    for a, b in CountTree(sets, percent).candidates():
        while len(apart := np.flatnonzero(groups.label[a] != groups.label[b])):
            a, b = a[apart], b[apart]
            hub = int(np.bincount(np.append(a, b)).argmax())
            mine = (a == hub) | (b == hub)
            others = np.unique(np.where(a == hub, b, a)[mine])
            for start in range(0, len(others), 256):
                verify(hub, others[start: start + 256])
            a, b = a[~mine], b[~mine]
    return groups.label


def describe(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Per row: doc_id, text_key, n_shingles, the name of its set (NULL if empty) and the keys of its bands."""
    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL("text_key long, n_shingles long, node long, keys array<long>").fields])

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(raw.as_py(), width) for raw in batch["raw"]]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["text_key"], pa.array([len(one) for one in sets], pa.int64()),
                pa.array([set_key(one) if len(one) else None for one in sets], pa.int64()),
                pa.array([band_keys(one, percent) for one in sets], pa.list_(pa.int64()))], schema.names)

    return docs.select("doc_id", _text_key(), utf8().alias("raw")).mapInArrow(of, schema)


def _text_key():
    return F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key")


def _sets(docs: DataFrame, chosen: DataFrame, width: int) -> DataFrame:
    """The shingles of each chosen set, read again from one of the texts that have it."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            fresh = [k for k, node in enumerate(batch["node"].to_pylist()) if node not in seen and not seen.add(node)]
            yield pa.RecordBatch.from_arrays([
                batch["node"].take(pa.array(fresh, pa.int64())), pa.array([shingle_set(batch["raw"][k].as_py(), width).tobytes() for k in fresh], pa.binary())], ["node", "shingles"])

    texts = docs.select(F.col("doc_id").alias("of"), _text_key().alias("of_key"), utf8().alias("raw"))
    return texts.join(chosen, (F.col("text_key") == F.col("of_key")) & F.col("doc_id").eqNullSafe(F.col("of"))).select(
        "node", "raw").mapInArrow(of, "node long, shingles binary")


def _link(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) among the sets of each place. ``placed`` has pivot, part, node and label."""
    def link(place: pd.DataFrame) -> pd.DataFrame:
        place = place.drop_duplicates("node").sort_values("node", ignore_index=True)
        nodes = place["node"].to_numpy()
        label = link_sets([np.frombuffer(raw, np.uint64) for raw in place["shingles"]], place["label"].to_numpy(), percent)
        linked = label != np.arange(len(label))
        return pd.DataFrame({"a": nodes[linked], "b": nodes[label[linked]]})

    return placed.join(sets, "node").groupBy("pivot", "part").applyInPandas(link, "a long, b long")


def link_documents(docs: DataFrame, described: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Links (a, b) between names of sets that join exactly what chains of links join."""
    keyed = described.select("node", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("pivot"), F.max("node").alias("last")).filter("pivot < last").drop("last")
    members = checkpointed(keyed.join(shared, "key").select("pivot", "node").distinct())
    texts = described.filter("node IS NOT NULL").groupBy("node").agg(
        F.min(F.struct("text_key", "doc_id")).alias("text"), F.first("n_shingles").alias("n_shingles"))
    chosen = checkpointed(members.select("node").distinct().join(texts, "node").select("node", "n_shingles", "text.*"))
    sets = checkpointed(_sets(docs, chosen.drop("n_shingles"), width))

    def parts(counted: DataFrame) -> DataFrame:
        needed = F.ceil(F.greatest(F.count("*") / PART_SETS, F.sum("n_shingles") / PART_SHINGLES))
        return counted.groupBy("pivot").agg(needed.cast("int").alias("parts"))

    sized = members.join(chosen.select("node", "n_shingles"), "node")
    dealt = checkpointed(sized.join(parts(sized), "pivot").drop("n_shingles"))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    placed = dealt.select("pivot", "node", F.explode(F.when(F.col("node") == F.col("pivot"), every).otherwise(F.array(own))).alias("part"))
    links = checkpointed(_link(placed.withColumn("label", F.col("node")), sets, percent))
    crowded = dealt.filter("parts > 1")
    if crowded.isEmpty():
        return links
    roots = components(links)
    rooted = crowded.join(roots, F.col("node") == F.col("member"), "left").withColumn("label", F.coalesce("root", "node")).drop("member", "root")
    centre = rooted.filter("node = pivot").select("pivot", F.col("label").alias("centre"))
    rooted = checkpointed(rooted.join(centre, "pivot").withColumn("apart", F.col("label") != F.col("centre")))
    loose = rooted.filter("apart").join(chosen.select("node", "n_shingles"), "node")
    blocked = rooted.join(parts(loose).withColumnRenamed("parts", "blocks"), "pivot")
    block = F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks")).cast("int")
    visits = F.when(F.col("apart"), F.transform(every, lambda part: part * F.col("blocks") + block)).otherwise(F.array().cast("array<int>"))
    home = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: own * F.col("blocks") + k)
    meeting = blocked.select("pivot", "node", "label", F.explode(F.array_distinct(F.concat(visits, home))).alias("part"))
    return links.union(_link(meeting, sets, percent))


def similar_documents(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Per row: doc_id, n_shingles and component_id, the smallest doc_id that links reach."""
    described = checkpointed(describe(docs, width, percent))
    roots = components(link_documents(docs, described, width, percent))
    first = described.filter("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    placed = checkpointed(first.join(roots, F.col("node") == F.col("member"), "left").select("node", "first_id", F.coalesce("root", "node").alias("root")))
    ids = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = placed.join(ids, "root").select(F.col("node").alias("of"), "component_id")
    return described.join(named, F.col("node") == F.col("of"), "left").select(
        "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def run_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names every document's component of texts that share nine tenths of their three-word shingles."""
    return similar_documents(read_documents(spark, data_dir))
