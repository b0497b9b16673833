"""Language-model scores from a hierarchical Pitman-Yor model.

Words are dishes and the words before them are restaurants. Every word has a restaurant of its own, as has the beginning
of a text; all share one parent restaurant. A customer either joins a table that serves the word or opens a new one, which
sends a customer to the parent. Gibbs sweeps draw the numbers of tables given all else, and the predictive probabilities of
several draws are averaged.

All occurrences of a word go to one partition, with the word before them. There, tables can be drawn for every restaurant
that serves the word. What a restaurant's customers and tables come to is summed between sweeps: for the ``CODED`` most
frequent words on the driver, for all others in the partition that their hash names, which answers whoever asked. The
``TABLED`` most frequent words are dealt out by the word before them as well, so no partition is flooded; the driver
seats their guests at the parent's. Pairs of two such words are counted before they are sent, and their probabilities are
sent to the texts instead. Both numbers only save time and space. Within a sweep the partitions use the totals of the sweep
before. A word with more than ``TABLE_LIMIT`` customers in a restaurant is served by several waiters, each with tables of
their own. Words, and pairs of words, are told apart by 64-bit hashes.

A NULL or empty text has one token, the end. Repeated rows count and are scored like any other. Without
training documents each word is as likely as any other. An empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.llm.frames import checkpointed, read_documents, shuffle_partitions, utf8

CODED = 65_000
TABLED = 2_000
TABLE_LIMIT = 128
EXACT_LEVELS = 1024
SWEEPS = 2
SAMPLES = 4
DISCOUNT, STRENGTH = 0.75, 1.0
PARENT_DISCOUNT, PARENT_STRENGTH = 0.6, 1.0
_FLUSH_TOKENS = 2_000_000
_END = 1  # hash that stands for the end of a text, and so for what comes before the next
_OTHER = 65_535  # code of all words that have none
_HASHED = np.uint64(1 << 63)  # marks a restaurant named by its hash, not its code
_SPREAD = np.uint64(0x9E3779B97F4A7C15)

_SUM = np.dtype([("row", "i8"), ("base", "f8"), ("score", "f8"), ("known", "i4")])
_CELL = np.dtype([("context", "u2"), ("word", "u2"), ("chance", "f8")])
_COUNT = np.dtype([("word", "u8"), ("context", "u2"), ("count", "i8")])


def log_partitions(discount: float) -> np.ndarray:
    """Log generalised Stirling numbers: the weight of seating c customers at t tables, by c and t."""
    table = np.full((TABLE_LIMIT + 1, TABLE_LIMIT + 1), -np.inf)
    table[1, 1] = 0.0
    tables = np.arange(1, TABLE_LIMIT + 1)
    for c in range(1, TABLE_LIMIT):
        with np.errstate(divide="ignore", invalid="ignore"):
            stay = table[c, 1:] + np.log(np.maximum(c - discount * tables, 0))
        table[c + 1, 1:] = np.logaddexp(table[c, :-1], stay)
    return table


def draw_tables(customers: np.ndarray, log_weight: np.ndarray, discount: float, draw: np.random.Generator) -> np.ndarray:
    """Numbers of tables for groups of customers, from their exact distribution given the weight of a new table."""
    full, rest = np.divmod(customers, TABLE_LIMIT)
    tables = (rest == 1).astype(np.int64)
    weights = log_partitions(discount)

    def chances(size: int, rows: np.ndarray) -> np.ndarray:
        logs = weights[size, 1: size + 1] + log_weight[rows, None] * np.arange(1, size + 1)
        chance = np.exp(logs - logs.max(axis=1, keepdims=True))
        return chance / chance.sum(axis=1, keepdims=True)

    order = np.argsort(rest, kind="stable")
    edges = np.searchsorted(rest[order], np.arange(TABLE_LIMIT + 1))
    for size in range(2, TABLE_LIMIT):
        for start in range(edges[size], edges[size + 1], 20_000):
            rows = order[start: min(edges[size + 1], start + 20_000)]
            below = chances(size, rows).cumsum(axis=1) < draw.random(len(rows))[:, None]
            tables[rows] = np.minimum(below.sum(axis=1), size - 1) + 1
    many = np.flatnonzero(full)
    for start in range(0, len(many), 20_000):
        rows = many[start: start + 20_000]
        chance, t = chances(TABLE_LIMIT, rows), np.arange(1, TABLE_LIMIT + 1)
        mean = chance @ t
        spread = np.sqrt(np.maximum(chance @ t ** 2 - mean ** 2, 0) * full[rows])
        drawn = np.rint(mean * full[rows] + spread * draw.standard_normal(len(rows))).astype(np.int64)
        tables[rows] += np.clip(drawn, full[rows], full[rows] * TABLE_LIMIT)
    return tables


class Codes:
    """Numbers for frequent words, most frequent first; the end of a text is number 0."""

    def __init__(self, hashes: np.ndarray, tabled: int) -> None:
        self.hashes = hashes
        self.size, self.tabled = len(hashes), min(tabled, len(hashes))
        self.order = np.argsort(hashes)
        self.sorted = hashes[self.order]

    def of(self, words: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.sorted, words), self.size - 1)
        return np.where(self.sorted[at] == words, self.order[at], _OTHER)


class Totals:
    """What all partitions know: customers and tables of coded restaurants, the tabled words' counts and probabilities at the
    parent's, the parent's customers and tables, and all tokens and distinct words."""

    def __init__(self, values: np.ndarray, codes: Codes, draw: np.random.Generator) -> None:
        self.customers, self.tables, guests, self.counts, rest = np.split(values, np.cumsum([codes.size] * 2 + [codes.tabled] * 2))
        self.parent_customers, self.parent_tables, self.tokens, self.words = rest
        seen = self.counts > 0
        self.words += seen.sum()
        tables = seen.astype(np.int64)
        weight = np.log((PARENT_STRENGTH + PARENT_DISCOUNT * (self.parent_tables + seen.sum())) / (self.words + 1))
        tables[seen] = draw_tables(guests[seen].astype(np.int64), np.full(seen.sum(), weight), PARENT_DISCOUNT, draw)
        self.parent_tables += tables.sum()
        self.parent = self.at_parent(guests, tables)

    def at_parent(self, guests: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Probabilities of words at the parent's."""
        new = (PARENT_STRENGTH + PARENT_DISCOUNT * self.parent_tables) / (PARENT_STRENGTH + self.parent_customers)
        return (guests - PARENT_DISCOUNT * tables) / (PARENT_STRENGTH + self.parent_customers) + new / (self.words + 1)

    def base(self, count: np.ndarray) -> np.ndarray:
        """Log probabilities by word counts alone."""
        return np.log10((count + 0.5) / (self.tokens + 0.5 * (self.words + 1)))


class Dishes:
    """Occurrences of some words: the words, their customers by restaurant, and where they occur.

    Restaurants are numbered by their code, and then, those without one, by the partition that sums them up.
    """

    def __init__(self, items: Iterable[tuple], codes: Codes, parts: int) -> None:
        columns: tuple[list[np.ndarray], ...] = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        answers = {}
        for _, (kind, *item) in items:
            if kind == "counts":
                counts = np.frombuffer(item[0], _COUNT)
                found = counts["word"], counts["context"].astype(np.uint64), counts["count"], np.full(len(counts), -1)
            elif kind == "tokens":
                names, times, before, hashes, places, first = item
                context = np.frombuffer(before, np.uint16).astype(np.uint64)
                context[context == _OTHER] = np.frombuffer(hashes, np.uint64)
                place = np.frombuffer(places, np.uint32).astype(np.int64)
                found = np.repeat(np.frombuffer(names, np.uint64), np.frombuffer(times, np.uint32)), context, place & 1, (place >> 1) + first
            else:
                answers[item[0]] = np.frombuffer(item[1], np.uint32).reshape(2, -1)
                continue
            for column, values in zip(columns, found):
                column.append(values)
        words, contexts, weights, self.rows = map(np.concatenate, columns)
        pairs, self.pair = np.unique(words + contexts * _SPREAD, return_inverse=True)
        first = np.empty(len(pairs), np.int64)
        first[self.pair] = np.arange(len(words))
        self.words, self.pair_word = np.unique(words[first], return_inverse=True)
        self.customers = np.bincount(self.pair, weights, len(first)).astype(np.int64)
        number = codes.of(self.words)
        self.codes, self.shared = codes, np.flatnonzero(number < codes.tabled)
        self.number = number[self.shared]
        self.local = np.ones(len(self.words), bool)
        self.local[self.shared] = False
        self.count = np.bincount(self.pair_word, self.customers, len(self.words)).astype(np.int64)

        self.restaurant = contexts[first].astype(np.int64)
        hashed = contexts[first] >= _HASHED
        names, at = np.unique(contexts[first][hashed], return_inverse=True)
        to = names % np.uint64(parts)
        order = np.argsort(to, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.restaurant[hashed] = codes.size + place[at]
        self.names, self.edges = names[order], np.searchsorted(to[order], np.arange(parts + 1))
        self.answers = np.concatenate([np.zeros((2, 0), np.uint32), *(answers[j] for j in sorted(answers))], axis=1)

    def report(self, k: int, turn: int, tables: np.ndarray, parent_tables: np.ndarray) -> Iterator[tuple[int, tuple]]:
        """This partition's share of all totals. Names and customers of restaurants are told in the first turn only."""
        size = self.codes.size + len(self.names)
        customers, opened = np.bincount(self.restaurant, self.customers, size), np.bincount(self.restaurant, tables, size)
        shared = np.zeros((2, self.codes.tabled))
        shared[0, self.number] = np.bincount(self.pair_word, tables, len(self.words))[self.shared]
        shared[1, self.number] = self.count[self.shared]
        yield k, ("totals", np.concatenate([customers[: self.codes.size], opened[: self.codes.size], *shared, [
            tables.sum(), parent_tables[self.local].sum(), self.customers.sum(), (self.count[self.local] > 0).sum()]]))
        customers, opened = customers[self.codes.size:].astype(np.uint32), opened[self.codes.size:].astype(np.uint32)
        for part in np.flatnonzero(np.diff(self.edges)):
            here = slice(self.edges[part], self.edges[part + 1])
            if turn == 0:
                yield int(part), ("names", k, self.names[here].tobytes(), customers[here].tobytes())
            yield int(part), ("tables", k, turn, opened[here].tobytes())

    def sweep(self, totals: Totals, draw: np.random.Generator, steps: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yields draws: tables by restaurant and word, tables at the parent's by word, and the parent's probabilities."""
        parent = (self.count + 0.5) / (totals.tokens + 0.5 * (totals.words + 1))
        parent[self.shared] = totals.parent[self.number]
        seated = self.customers > 0
        tables = np.zeros(len(seated), np.int64)
        ask = np.log(STRENGTH + DISCOUNT * np.append(totals.tables, self.answers[1])[self.restaurant[seated]])
        weight = np.log((PARENT_STRENGTH + PARENT_DISCOUNT * totals.parent_tables) / (totals.words + 1))
        for _ in range(steps):
            tables[seated] = draw_tables(self.customers[seated], ask + np.log(parent[self.pair_word[seated]]), DISCOUNT, draw)
            guests = np.bincount(self.pair_word, tables, len(self.words)).astype(np.int64)
            parent_tables = np.zeros(len(guests), np.int64)
            open_ = self.local & (guests > 0)
            parent_tables[open_] = draw_tables(guests[open_], np.full(open_.sum(), weight), PARENT_DISCOUNT, draw)
            parent = totals.at_parent(guests, parent_tables)
            parent[self.shared] = totals.parent[self.number]
            yield tables, parent_tables, parent

    def probabilities(self, totals: Totals, draw: np.random.Generator) -> np.ndarray:
        """The probability of each pair's word after its context, averaged over draws."""
        pairs = np.zeros(len(self.customers))
        customers, opened = (np.append(a, b)[self.restaurant] for a, b in zip((totals.customers, totals.tables), self.answers))
        for k, (tables, _, parent) in enumerate(self.sweep(totals, draw, SAMPLES + 1)):
            if k:
                own = self.customers - DISCOUNT * tables + (STRENGTH + DISCOUNT * opened) * parent[self.pair_word]
                pairs += own / (STRENGTH + customers) / SAMPLES
        return pairs


def answer(items: Iterable[tuple], turn: int) -> Iterator[tuple[int, tuple]]:
    """Sums up the restaurants of one partition and tells everyone who has customers there."""
    asked, tables = {}, {}
    for part, (kind, *item) in items:
        if kind == "names":
            asked[item[0]] = np.frombuffer(item[1], np.uint64), np.frombuffer(item[2], np.uint32)
        elif kind == "tables" and item[1] == turn:
            tables[item[0]] = np.frombuffer(item[2], np.uint32)
    if asked:
        names, at = np.unique(np.concatenate([names for names, _ in asked.values()]), return_inverse=True)
        sums = np.stack([np.bincount(at, np.concatenate(values), len(names)).astype(np.uint32)[at] for values in (
            [customers for _, customers in asked.values()], [tables[k] for k in asked])])
        end = 0
        for k, (own, _) in asked.items():
            start, end = end, end + len(own)
            yield k, ("answer", part, sums[:, start:end].tobytes())


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def frequent_words(docs: DataFrame, most: int) -> np.ndarray:
    """Hashes of the most frequent words of the training documents.

    The numbers of words by frequency tell how frequent a word must be, so the driver gets few more than it asks for, whatever
    the number of partitions. Of equally frequent words those with the lowest hashes are taken; they are spread evenly.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words: Counter[bytes] = Counter()
            for raw in batch["raw"]:
                words.update(raw.lower().split())
            yield pd.DataFrame({"word": word_hashes(list(words)).view(np.int64), "n": np.array(list(words.values()), np.int64)})

    counted = docs.filter("learned").select("raw").mapInPandas(count, "word long, n long")
    words = checkpointed(counted.groupBy("word").agg(F.sum("n").alias("n")).withColumn(
        "level", F.when(F.col("n") < EXACT_LEVELS, F.col("n")).otherwise(EXACT_LEVELS + F.floor(64 * F.log2(F.col("n") / EXACT_LEVELS)))))
    above = level = size = 0
    for level, size in words.groupBy("level").count().orderBy(F.desc("level")).collect():
        if above + size >= most:
            break
        above += size
    likely = F.col("level") > level
    rest = most - above
    if level < EXACT_LEVELS and size > 4 * (rest + 100):  # far more equals than places: the lowest hashes are surely among these
        likely = likely | (F.col("level") == level) & (F.col("word") < int((2 * (rest + 100) / size - 0.5) * 2 ** 64))
    else:
        likely = likely | (F.col("level") == level)
    top = words.where(likely).orderBy(F.desc("n"), "word").limit(most).collect()
    return np.array([r["word"] for r in top], np.int64).view(np.uint64)


def _dealer(codes: Codes, parts: int):
    """Deals the tokens of texts to partitions by word; pairs of tabled words as counts."""
    def partition(words: np.ndarray, numbers: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        return np.where(numbers < codes.tabled, (words + contexts * _SPREAD) >> np.uint64(20), words) % np.uint64(parts)

    def dealt(words: np.ndarray, places: np.ndarray, first: int) -> Iterator[tuple[int, tuple]]:
        numbers = codes.of(words)
        before = np.append(0, numbers[:-1])
        contexts = np.where(before < _OTHER, before.astype(np.uint64), np.append(np.uint64(_END), words[:-1]) | _HASHED)
        common = (numbers < codes.tabled) & (before < codes.tabled)
        learned = common & (places & 1 == 1)
        _, at, counts = np.unique(numbers[learned] * codes.tabled + before[learned], return_index=True, return_counts=True)
        table = np.empty(len(at), _COUNT)
        table["word"], table["context"], table["count"] = words[learned][at], before[learned][at], counts
        to = partition(table["word"], numbers[learned][at], contexts[learned][at])
        for part in np.unique(to):
            yield int(part), ("counts", table[to == part].tobytes())
        rest = ~common
        words, before, contexts, places, to = words[rest], before[rest], contexts[rest], places[rest], partition(words, numbers, contexts)[rest]
        order = np.argsort(words)
        order = order[np.argsort(to[order].astype(np.uint16 if parts <= 1 << 16 else np.int64), kind="stable")]
        words, before, contexts, places, edges = words[order], before[order], contexts[order], places[order], np.searchsorted(to[order], np.arange(parts + 1))
        for part in np.flatnonzero(np.diff(edges)):
            here = slice(edges[part], edges[part + 1])
            names, times = np.unique(words[here], return_counts=True)
            yield int(part), ("tokens", names.tobytes(), times.astype(np.uint32).tobytes(), before[here].astype(np.uint16).tobytes(),
                              contexts[here][before[here] == _OTHER].tobytes(), places[here].tobytes(), first)

    def deal(rows: Iterable[tuple]) -> Iterator[tuple[int, tuple]]:
        words, places, size, first = [], [], 0, 0
        for row, _, learned, raw in rows:
            first = row if not words else first
            own = np.append(word_hashes(raw.lower().split()), np.uint64(_END))
            words.append(own)
            places.append(np.full(len(own), (row - first) << 1 | learned, np.uint32))
            size += len(own)
            if size >= _FLUSH_TOKENS:
                yield from dealt(np.concatenate(words), np.concatenate(places), first)
                words, places, size = [], [], 0
        if words:
            yield from dealt(np.concatenate(words), np.concatenate(places), first)

    return deal


def score_documents(docs: DataFrame, coded: int = CODED, tabled: int = TABLED) -> DataFrame:
    """Per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score, the log10 probabilities of the
    text by word counts alone and by the model. A fifth of the documents, by a checksum of their ids, is held out."""
    spark, parts = docs.sparkSession, shuffle_partitions(docs.sparkSession)
    context = spark.sparkContext
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", (~held_out).alias("learned"), utf8().alias("raw"))
    codes = Codes(np.append(np.uint64(_END), frequent_words(texts, coded)), tabled)
    rows = texts.rdd.map(lambda r: (r[0], r[1], r[2], bytes(r[3])))
    dishes = rows.mapPartitions(lambda part: _dealer(codes, parts)(part)).partitionBy(parts)

    def opened(k: int, items: Iterable[tuple]) -> Iterator[tuple[int, tuple]]:
        here = Dishes(items, codes, parts)
        yield from here.report(k, 0, np.minimum(here.customers, 1), np.minimum(here.count, 1))

    def summed(reports: RDD, turn: int) -> Totals:
        values = reports.filter(lambda item: item[1][0] == "totals").map(lambda item: item[1][1]).treeReduce(np.add)
        return Totals(values, codes, np.random.default_rng([turn, parts]))

    first = dishes.mapPartitionsWithIndex(opened).partitionBy(parts)
    totals = summed(first, 0)
    answers = first.mapPartitions(lambda items: answer(items, 0)).partitionBy(parts)
    for turn in range(1, SWEEPS + 1):
        def swept(k: int, items: Iterable[tuple], totals: Totals = totals, turn: int = turn) -> Iterator[tuple[int, tuple]]:
            here = Dishes(items, codes, parts)
            *_, (tables, parent_tables, _) = here.sweep(totals, np.random.default_rng([turn, k]), 2)
            yield from here.report(k, turn, tables, parent_tables)
        reports = dishes.union(answers).mapPartitionsWithIndex(swept).partitionBy(parts)
        totals = summed(reports, turn)
        answers = first.union(reports).mapPartitions(lambda items, turn=turn: answer(items, turn)).partitionBy(parts)

    def score_rare(k: int, items: Iterable[tuple]) -> Iterator[tuple[int, tuple]]:
        here = Dishes(items, codes, parts)
        chances = here.probabilities(totals, np.random.default_rng([SWEEPS + 1, k]))
        number = np.full(len(here.words), _OTHER)
        number[here.shared] = here.number
        common = (number[here.pair_word] < here.codes.tabled) & (here.restaurant < here.codes.tabled)
        cells = np.empty(common.sum(), _CELL)
        cells["context"], cells["word"], cells["chance"] = here.restaurant[common], number[here.pair_word[common]], chances[common]
        yield k, ("cells", cells.tobytes())
        here.count[here.shared] = totals.counts[here.number]
        placed = here.rows >= 0
        found, at = np.unique(here.rows[placed], return_inverse=True)
        sums = np.empty(len(found), _SUM)
        pair = here.pair[placed]
        count = here.count[here.pair_word[pair]]
        sums["row"], sums["known"] = found, np.bincount(at, count > 0, len(found))
        sums["base"] = np.bincount(at, totals.base(count), len(found))
        sums["score"] = np.bincount(at, np.log10(chances)[pair], len(found))
        to = found % parts
        for part in np.unique(to):
            yield int(part), ("sums", sums[to == part].tobytes())

    sums = dishes.union(answers).mapPartitionsWithIndex(score_rare).partitionBy(parts)
    ask = (STRENGTH + DISCOUNT * totals.tables) / (STRENGTH + totals.customers)
    table = np.outer(ask[: codes.tabled], totals.parent)
    for blob in sums.filter(lambda item: item[1][0] == "cells").map(lambda item: item[1][1]).toLocalIterator():
        cells = np.frombuffer(blob, _CELL)  # at most one per pair of tabled words
        table[cells["context"], cells["word"]] = cells["chance"]
    model = context.broadcast(np.log10(table))

    def score_common(rows: Iterable[tuple]) -> Iterator[tuple[int, tuple]]:
        logs, counts = model.value, totals.counts
        common = Codes(codes.hashes[: len(counts)], len(counts))
        base = totals.base(counts)
        for row, doc_id, learned, raw in rows:
            words = np.append(word_hashes(raw.lower().split()), np.uint64(_END))
            dish = common.of(words)
            before = np.append(0, dish[:-1])
            mine = (dish < common.tabled) & (before < common.tabled)
            before, dish = before[mine], dish[mine]
            yield row % parts, ("text", row, doc_id, not learned, len(words), int((counts[dish] > 0).sum()), float(base[dish].sum()), float(logs[before, dish].sum()))

    tokens = int(totals.tokens)

    def joined(items: Iterable[tuple[int, tuple]]) -> Iterator[tuple]:
        blobs, whole = [], []
        for _, (kind, *item) in items:
            if kind != "cells":
                blobs.append(item[0]) if kind == "sums" else whole.append(item)
        sums = np.frombuffer(b"".join(blobs), _SUM)
        found, at = np.unique(sums["row"], return_inverse=True)
        known, base, score = (np.bincount(at, sums[name], len(found)) for name in ("known", "base", "score"))
        place = dict(zip(found.tolist(), range(len(found))))
        for row, doc_id, held, n_tokens, n, b, s in whole:
            i = place.get(row)
            if i is not None:
                n, b, s = n + int(known[i]), b + float(base[i]), s + float(score[i])
            yield doc_id, held, n_tokens, n, tokens, b, s

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("held_out", T.BooleanType())] + [
        T.StructField(name, T.LongType()) for name in ("n_tokens", "n_known", "train_tokens")] + [
        T.StructField(name, T.DoubleType()) for name in ("base_score", "score")])
    return spark.createDataFrame(sums.union(rows.mapPartitions(score_common).partitionBy(parts)).mapPartitions(joined), schema)


def run_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learns the model from the training documents and scores every document."""
    return score_documents(read_documents(spark, data_dir))
