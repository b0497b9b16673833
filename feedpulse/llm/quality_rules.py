"""Quality rules combined by weak supervision.

Each rule votes that a text is good or bad, or abstains. Nobody says how far a rule can be trusted:
expectation-maximisation estimates, from how the rules agree over the whole corpus, how often each votes
either way on good and on bad texts. The posterior probability of a good text then decides, so a text is
not lost because one weak rule dislikes it.

Votes take few values, so the corpus reduces to one count per vote pattern (at most 3 to the number of
rules), whatever its size; the estimation runs on those counts.

NULL and empty texts have zero counts and no votes in their favour; repeated rows are judged alike, each
row on its own; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.llm.frames import broadcast_if_small, checkpointed, read_documents, utf8

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
BAD, ABSTAIN, GOOD = 0, 1, 2
RULES = ("symbols", "repeated_words", "repeated_lines", "letters", "word_ends", "capitals", "exclamations", "variety")

_SPACE = b" \t\n\r\x0b\f"
_CONTINUATION = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"
_NO_LETTER = bytes(c for c in range(0x21, 0x80) if not chr(c).isalpha())
_PLAIN_WORD = re.compile(rb"[A-Za-z\x80-\xff][.,;:?!)\"']?$")
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_LOWER = bytes(range(ord("a"), ord("z") + 1))


def _removed(raw: bytes, kind: bytes) -> int:
    return len(raw) - len(raw.translate(None, kind))


def repeated_window_words(ids: np.ndarray, width: int = 3) -> int:
    """Words that stand in a window of ``width`` words found at least twice in the text."""
    if len(ids) <= width:
        return 0
    windows = ids[: len(ids) - width + 1]
    for k in range(1, width):
        _, windows = np.unique(windows * (int(ids.max()) + 1) + ids[k: len(ids) - width + 1 + k], return_inverse=True)
    twice = np.bincount(windows)[windows] > 1
    inside = np.zeros(len(ids), bool)
    for k in range(width):
        inside[k: len(twice) + k] |= twice
    return int(inside.sum())


def _vote(value: float, good: tuple[float, float], fair: tuple[float, float]) -> int:
    """Good inside the first range, bad outside the second, no vote between them."""
    if good[0] <= value <= good[1]:
        return GOOD
    return ABSTAIN if fair[0] <= value <= fair[1] else BAD


def measure(raw: bytes) -> tuple[int, ...]:
    """Words, word characters, symbols, repeated lines, words in repeated windows, and the coded votes of one text."""
    words = raw.split()
    n = len(words)
    codes: dict[bytes, int] = {}
    ids = np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.int64, n)
    chars = len(raw.translate(None, _CONTINUATION + _SPACE))
    symbols = _removed(raw, _SYMBOLS)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    repeated_lines = len(lines) - len(set(lines))
    repeated_words = repeated_window_words(ids)
    if n == 0:
        return 0, 0, symbols, 0, 0, _coded([BAD] * len(RULES))
    upper, lower = _removed(raw, _UPPER), _removed(raw, _LOWER)
    plain = sum(bool(_PLAIN_WORD.search(w[-2:])) * times for w, times in Counter(words).items())
    votes = [
        _vote(symbols / chars, (0, 0.01), (0, 0.05)),
        _vote(repeated_words / n, (0, 0.1), (0, 0.3)),
        _vote(repeated_lines / len(lines), (0, 0.05), (0, 0.3)),
        _vote(_removed(raw, _NO_LETTER) / chars, (0, 0.06), (0, 0.12)),
        _vote(plain / n, (0.95, 1), (0.85, 1)),
        _vote(upper / max(1, upper + lower), (0, 0.15), (0, 0.4)),
        _vote(raw.count(b"!") / n, (0, 0.05), (0, 0.3)),
        _vote(len(codes) / n ** 0.75, (0.7, 1e9), (0.3, 1e9)),
    ]
    return n, chars, symbols, repeated_lines, repeated_words, _coded(votes)


def _coded(votes: list[int]) -> int:
    return sum(v * 3 ** k for k, v in enumerate(votes))


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in COUNTS] + [T.StructField("votes", T.IntegerType())]))
def text_measures(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(raw) for raw in texts], columns=[*COUNTS, "votes"])


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns.

    Returns the posterior probability of a good text for each pattern, and the estimated probability of each
    vote by class, rule and vote. Estimation starts from the share of bad votes, which tells the two classes apart.
    """
    votes = patterns[:, None] // 3 ** np.arange(len(RULES)) % 3
    one_hot = (votes[:, :, None] == np.arange(3)).astype(float)
    good = np.where((votes == BAD).any(axis=1), 0.1, 0.95)
    for _ in range(rounds):
        belief = np.stack([1 - good, good]) * counts
        share = (belief.sum(axis=1) + 1) / (counts.sum() + 2)
        chance = (np.einsum("cp,prv->crv", belief, one_hot) + 0.1) / (belief.sum(axis=1)[:, None, None] + 0.3)
        logs = np.log(share)[:, None] + np.einsum("prv,crv->cp", one_hot, np.log(chance))
        new = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))
        done, good = np.abs(new - good).max(initial=0) < 1e-6, new
        if done:
            break
    return good, chance


def pattern_posteriors(measured: DataFrame) -> DataFrame:
    """One row per vote pattern seen: votes, posterior. Base failures do not take part in the estimation."""
    rows = measured.filter(~base_failed()).groupBy("votes").count().collect()  # at most 3 ** len(RULES)
    patterns = np.arange(3 ** len(RULES))
    counts = np.zeros(len(patterns))
    for row in rows:
        counts[row["votes"]] = row["count"]
    seen = counts > 0
    posterior, _ = fit_votes(patterns[seen], counts[seen]) if seen.any() else (np.zeros(0), None)
    return measured.sparkSession.createDataFrame(
        [(int(p), float(q)) for p, q in zip(patterns[seen], posterior)], "votes int, posterior double")


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def judge_documents(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per document: doc_id, its counts, base_failed, kept, and the posterior probability of a good text."""
    measured = checkpointed(docs.select("doc_id", text_measures(utf8()).alias("m")).select("doc_id", "m.*"))
    judged = measured.join(broadcast_if_small(pattern_posteriors(measured)), "votes", "left")
    return judged.select(
        "doc_id", *COUNTS,
        base_failed().alias("base_failed"),
        (~base_failed() & (F.coalesce("posterior", F.lit(0.0)) >= threshold)).alias("kept"), F.col("posterior"))


def keep_good(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that pass, all columns unchanged. Texts are measured twice rather than moved."""
    measured = docs.select(text_measures(utf8()).alias("m")).select("m.*")
    passed = [r["votes"] for r in pattern_posteriors(measured).filter(F.col("posterior") >= threshold).collect()]
    own = "__measures"
    marked = docs.withColumn(own, text_measures(utf8()))
    failed = (F.col(f"{own}.n_words") < MIN_WORDS) | (
        100 * F.col(f"{own}.n_repeat_words") > MAX_REPEATED_PERCENT * F.col(f"{own}.n_words"))
    return marked.filter(~failed & F.col(f"{own}.votes").isin(passed)).drop(own)


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judges every document by the combined rules."""
    return judge_documents(read_documents(spark, data_dir))
