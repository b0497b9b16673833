"""Secrets in texts: known formats, and literals assigned to names that sound secret.

Three formats are certain: values given to a password-like name, access keys, and long hexadecimal strings.
Beyond them, source code and configuration are read as pairs of a name and a literal (``db_pass = "..."``,
``"clientKey": "..."``, ``export SIGNING_KEY=...``). Names that are given another name pass its constant on, and
joined literals count as one, so a key that reaches ``auth_key`` through two variables is found where it is written. A
literal is reported if the names it reaches are sensitive enough for how random it looks.

Positions count code points, ends are exclusive. A NULL or empty text holds nothing. Repeated rows are reported
alike. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.llm.frames import read_documents

KINDS = ("assign", "access", "hex", "literal")
MIN_SCORE = 1.25  # a random literal under a name with "key" reaches 1.5, a short one under a password's name about 1.3
FULL_BITS = 48

_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

# Name, then := or => or = or :, then a quoted literal, a name or a bare value; further terms may be joined with +.
_NAME = r"[A-Za-z_][A-Za-z0-9_.-]{0,127}"
_PAIR = re.compile(rf"""(?<![A-Za-z0-9_.-])["']?({_NAME})["']?[\x20\t]*(?::=|=>|=(?!=)|:(?!//))[\x20\t]*(?=[^\s=])""")
_TERM = re.compile(r"""[\x20\t]*(?:"([^"\n]*)"|'([^'\n]*)'|([^\s"',;(){}\[\]+]+))""")
_JOINED = re.compile(r"[\x20\t]*\+(?=[\x20\t]*[\"'A-Za-z_])")

# How strongly parts of a name suggest a secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "pass": 0.8, "secret": 1.0, "token": 0.9, "credential": 0.9,
    "credentials": 0.9, "apikey": 1.0, "private": 0.6, "signing": 0.5, "auth": 0.5, "access": 0.4, "client": 0.2, "key": 0.5, "salt": 0.5,
}
_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


def name_score(name: str) -> float:
    """How sensitive a name sounds, by its parts and joined neighbours: ``apiKey`` has api, key and apikey."""
    parts = [part.lower() for part in _PART.findall(name)]
    return min(1.0, sum(SENSITIVE.get(part, 0.0) for part in parts + [a + b for a, b in zip(parts, parts[1:])]))


class Value:
    """A literal, or what an assignment joins from earlier values: its letters, and the best score of the names it reaches."""

    def __init__(self, literal: str = "", span: tuple[int, int] | None = None, sources: tuple[Value, ...] = ()) -> None:
        self.span, self.sources, self.score = span, sources, 0.0
        self.letters = Counter(literal)
        for source in sources:
            self.letters.update(source.letters)
        self.spaced = any(c.isspace() for c in literal) or any(source.spaced for source in sources)
        self.mixed = bool(re.search(r"[0-9]", literal)) or literal.lower() != literal or any(source.mixed for source in sources)
        if len(sources) > 1 and self.bits() >= FULL_BITS:  # more letters never make it less random
            self.letters = Counter({c: 1 for c in map(chr, range(FULL_BITS))})

    def bits(self) -> float:
        length = self.letters.total()
        return -sum(n * math.log2(n / length) for n in self.letters.values())

    def randomness(self) -> float:
        """Between 0 and 1: bits of the letter distribution times the length, full at FULL_BITS; 0 for plain words."""
        return 0.0 if self.letters.total() < 6 or self.spaced or not self.mixed else min(1.0, self.bits() / FULL_BITS)


def pairs(text: str) -> Iterator[tuple[str, list[tuple[str, int, int, bool]]]]:
    """Assignments in order: the name, and the joined terms as (text, start, end, is_quoted)."""
    for pair in _PAIR.finditer(text):
        terms, at = [], pair.end()
        while term := _TERM.match(text, at):
            group = term.lastindex
            terms.append((term[group], *term.span(group), group < 3))
            joined = _JOINED.match(text, term.end())
            if not joined:
                break
            at = joined.end()
        if terms:
            yield pair[1], terms


def assigned_literals(text: str) -> list[tuple[int, int]]:
    """Spans of the literals that reach a sensitive name."""
    assigned = [(name, name_score(name), terms) for name, terms in pairs(text)]
    if not any(score for _, score, _ in assigned):
        return []
    values: list[Value] = []
    latest: dict[str, Value] = {}
    for name, score, terms in assigned:
        sources = []
        for literal, start, end, quoted in terms:
            source = None if quoted else latest.get(literal)
            if source is None:
                source = Value(literal, (start, end))
                values.append(source)
            sources.append(source)
        latest[name] = whole = Value(sources=tuple(dict.fromkeys(sources)))
        values.append(whole)
        if score:
            whole.score = score + whole.randomness()
    for value in reversed(values):  # sources come before what they are joined to
        for source in value.sources:
            source.score = max(source.score, value.score)
    return sorted(value.span for value in values if value.span and value.span[0] < value.span[1] and value.score > MIN_SCORE)


def secret_spans(text: str) -> list[tuple[int, int, int]]:
    """All secrets of a text as (start, rank of the kind, end)."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in _KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if "=" in text or ":" in text:
        known = list(found)
        found += [(start, 3, end) for start, end in assigned_literals(text) if not any(a < end and start < b for a, _, b in known)]
    return sorted(found)


def _spelled(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


@F.pandas_udf(T.StructType([T.StructField(f"n_{kind}", T.LongType()) for kind in KINDS] + [
    T.StructField("base_sha256", T.StringType()), T.StructField("spans", T.StringType())]))
def scan_texts(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        spans = secret_spans(text)
        counts = Counter(kind for _, kind, _ in spans)
        base = _spelled([span for span in spans if span[1] < 3])
        rows.append((*(counts[k] for k in range(4)), hashlib.sha256(base.encode()).hexdigest(), _spelled(spans)))
    return pd.DataFrame(rows, columns=[*(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"])


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, counts by kind, the digest of the certain formats, and all spans as kind:start:end."""
    return docs.select("doc_id", scan_texts(F.coalesce("text", F.lit(""))).alias("s")).select(
        "doc_id", *[f"s.n_{kind}" for kind in KINDS[:3]], "s.base_sha256", "s.spans", f"s.n_{KINDS[3]}")


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scans every document for secrets."""
    return find_secrets(read_documents(spark, data_dir))
