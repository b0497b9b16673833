"""A quality classifier that reads bytes: a small convolutional network in numpy.

A text is cut into overlapping chunks of ``WIDTH`` bytes, one every ``STRIDE`` bytes, to its very end. Each byte has a
learned vector, and each chunk a mark for how far it echoes the bytes just before it; learned filters score each chunk; the highest score of each filter over the whole text (max-pooling)
goes into a small combination that gives one probability. Nothing but the text's bytes enters a score.

Training takes a bounded sample of labelled documents (``MAX_TRAINING_ROWS``, by a hash of their ids) and runs on
the driver; scoring runs in tasks, batch by batch, in blocks, so a very long text needs no more memory than a short one.

NULL and empty texts are scored like a text of padding. Repeated rows get equal scores. Without usable labels
every score is the prior, one half. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.frames import read_documents, utf8

WIDTH, STRIDE = 12, 6
VECTOR, FILTERS, HIDDEN = 8, 32, 16
MAX_ECHO = 20
MAX_TRAINING_ROWS = 4_000
EPOCHS = 8
BATCH = 32
_BLOCK = 8_192
_PAD = 0


@dataclass
class Network:
    """Byte vectors, filters with their offsets, and the two layers that combine the pooled filters."""

    vectors: np.ndarray
    filters: np.ndarray
    offsets: np.ndarray
    mix: np.ndarray
    mix_offsets: np.ndarray
    out: np.ndarray
    out_offset: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [self.vectors, self.filters, self.offsets, self.mix, self.mix_offsets, self.out, self.out_offset]


def new_network(seed: int = 7) -> Network:
    draw = np.random.default_rng(seed)
    return Network(*[a.astype(np.float32) for a in (
        draw.normal(0, 0.5, (256, VECTOR)), draw.normal(0, (WIDTH * VECTOR) ** -0.5, (WIDTH * VECTOR + 1, FILTERS)), np.zeros(FILTERS),
        draw.normal(0, FILTERS ** -0.5, (FILTERS, HIDDEN)), np.zeros(HIDDEN), draw.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1))])


def padded(raw: bytes) -> tuple[np.ndarray, int]:
    """The text's bytes behind ``MAX_ECHO`` bytes of padding and up to the end of the last chunk, and the number of chunks."""
    count = max(1, -(-(len(raw) - WIDTH) // STRIDE) + 1)
    data = np.full(MAX_ECHO + (count - 1) * STRIDE + WIDTH, _PAD, np.uint8)
    data[MAX_ECHO: MAX_ECHO + len(raw)] = np.frombuffer(raw, np.uint8)
    return data, count


def echoes(data: np.ndarray) -> np.ndarray:
    """For each chunk, the largest share of its bytes that stand a fixed distance (below ``MAX_ECHO``) earlier as well."""
    best = 0
    for back in range(2, MAX_ECHO):
        same = np.cumsum(data[MAX_ECHO - 1:] == data[MAX_ECHO - 1 - back: -back], dtype=np.int32)
        best = np.maximum(best, same[WIDTH::STRIDE] - same[:-WIDTH:STRIDE])
    return best.astype(np.float32) / WIDTH


def blocks(raw: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The overlapping chunks of a text, one per row, and their echoes, block by block."""
    data, count = padded(raw)
    for start in range(0, count, _BLOCK):
        part = data[start * STRIDE: MAX_ECHO + (min(count, start + _BLOCK) - 1) * STRIDE + WIDTH]
        yield np.lib.stride_tricks.sliding_window_view(part[MAX_ECHO:], WIDTH)[::STRIDE], echoes(part)


def pooled(net: Network, text: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The highest score of each filter over a text's blocks, and the bytes and the echo of the chunk that gave it."""
    best, where, echo = np.full(FILTERS, -np.inf, np.float32), np.zeros((FILTERS, WIDTH), np.uint8), np.zeros(FILTERS, np.float32)
    for seen, marks in text:
        scores = net.vectors[seen].reshape(len(seen), -1) @ net.filters[:-1] + marks[:, None] * net.filters[-1]
        top = scores.argmax(axis=0)
        value = scores[top, np.arange(FILTERS)]
        better = value > best
        best[better], where[better], echo[better] = value[better], seen[top[better]], marks[top[better]]
    return np.maximum(best + net.offsets, 0), where, echo


def probability(net: Network, pools: np.ndarray) -> np.ndarray:
    hidden = np.tanh(pools @ net.mix + net.mix_offsets)
    return 1 / (1 + np.exp(-np.clip(hidden @ net.out + net.out_offset, -30, 30)))


def train(texts: list[bytes], labels: np.ndarray, epochs: int = EPOCHS, seed: int = 7) -> Network:
    """Fits the network by Adam. A pooled filter learns from the one chunk that gave its highest score."""
    net, draw = new_network(seed), np.random.default_rng(seed)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in net.weights()]
    share = np.clip(labels.mean(), 0.02, 0.98)
    cost = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    read = [list(blocks(text)) for text in texts]
    step = 0
    for epoch in range(epochs):
        rate = 0.004 * (1 - epoch / epochs) + 0.0004
        order = draw.permutation(len(texts))
        for start in range(0, len(order), BATCH):
            rows = order[start: start + BATCH]
            found = [pooled(net, read[i]) for i in rows]
            pools, where, echo = (np.stack(part) for part in zip(*found))
            hidden = np.tanh(pools @ net.mix + net.mix_offsets)
            guess = probability(net, pools)
            error = ((guess - labels[rows]) * cost[rows] / len(rows)).astype(np.float32)
            to_hidden = error[:, None] * net.out * (1 - hidden ** 2)
            to_pools = (to_hidden @ net.mix.T) * (pools > 0)
            seen = np.concatenate([net.vectors[where].reshape(len(rows), FILTERS, -1), echo[:, :, None]], axis=2)
            slopes_filters = np.einsum("bf,bfx->xf", to_pools, seen)
            to_bytes = (to_pools[:, :, None] * net.filters[:-1].T).reshape(-1, VECTOR)
            slopes_vectors = np.zeros_like(net.vectors)
            np.add.at(slopes_vectors, where.reshape(-1), to_bytes)
            slopes = [slopes_vectors, slopes_filters, to_pools.sum(0), pools.T @ to_hidden, to_hidden.sum(0), hidden.T @ error, error.sum(keepdims=True)]
            step += 1
            for weight, slope, (mean, square) in zip(net.weights(), slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope ** 2 - square)
                weight -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-7)
    return net


def is_held_out(column: str = "doc_id"):
    """A third of the documents, by a checksum of their ids, never takes part in training."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % 3 == 1, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Network | None:
    """Trains on a hash sample of the labelled documents that are not held out; None if a class is missing."""
    usable = labels.filter("quality IS NOT NULL AND doc_id IS NOT NULL").filter(~is_held_out()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = docs.select("doc_id", utf8().alias("raw")).join(F.broadcast(chosen), "doc_id").collect()
    rows = sorted({(r["doc_id"], bytes(r["raw"]), r["quality"]) for r in rows})
    labels_seen = np.array([r[2] for r in rows], np.float32)
    return train([r[1] for r in rows], labels_seen) if len(set(labels_seen.tolist())) == 2 else None


def score_documents(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Per document: doc_id, held_out, score (the probability of good quality) and predicted."""
    net = fit_on_labels(docs, labels, max_rows)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if net is None or not len(texts):
            return pd.Series([0.5] * len(texts), dtype=float)
        return pd.Series(probability(net, np.stack([pooled(net, blocks(raw))[0] for raw in texts])).astype(float))

    scored = docs.select("doc_id", is_held_out().alias("held_out"), score(utf8()).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def run_byte_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learns quality from the labelled documents and scores them all."""
    return score_documents(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
