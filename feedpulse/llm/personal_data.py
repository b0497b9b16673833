"""Personal data found by format and by context, with Spark's own functions only.

Four formats are certain: e-mail addresses, IPv4 addresses, payment cards (checked by their Luhn digit) and
international phone numbers. They seed a search for identifiers that no format gives away. Each seed's
neighbouring words become lexical patterns; a pattern is trusted for a kind as far as the distinct identifiers
that it surrounds are of this kind; an identifier is trusted as its best pattern is. A few rounds of both let trust
spread through the graph of patterns and identifiers, and identifiers above a threshold are reported as well.

Positions count code points, ends are exclusive. A NULL or empty text holds nothing. Repeated rows are
reported alike. Very long texts are searched whole. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.frames import broadcast_if_small, checkpointed, read_documents

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
MIN_TRUST = 0.6
MIN_SEEDS = 3
MIN_DIGITS = 5
CONTEXT_CHARS = 120
BLOCK = 256

# Possessive quantifiers and the look-behind only spare the search repeated tries from the middle of a run.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
# Digits that neither a letter nor a time or fraction goes on from; several groups of them are one identifier, IPv4 addresses apart.
_GROUP = r"(?![0-9]++(?:\.[0-9]++){3}+(?![.0-9]))[0-9]++(?![().-]*+[\p{L}@_/%+#]|[:,][0-9])"
_IDENTIFIER = r"(?:\G|(?<![^\x20\x09-\x0D]))(?:\+[0-9][\x20().0-9-]+[0-9]|[(\[]?" + _GROUP + r"(?:[\x20().\[\]-]{1,3}+" + _GROUP + r")++|[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+)"
_OVER_255 = r"(?:^|\.)0*(?:[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is read there."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _positions(values: Column, advance: Callable[[Column, Column], Column]) -> Column:
    """The position before each value, from 0; ``advance`` gives the next one from a position and a value.

    Adding to an array copies it. So positions are gathered in blocks, and the blocks are joined at the end.
    """
    none = F.expr("cast(array() AS array<bigint>)")

    def add(done: Column, value: Column) -> Column:
        return F.struct(advance(done["at"], value).alias("at"), F.concat(done["seen"], F.array(done["at"])).alias("seen"))

    def add_block(done: Column, block: Column) -> Column:
        first = F.struct(done["last"]["at"].alias("at"), none.alias("seen"))
        return F.struct(F.aggregate(block, first, add).alias("last"), F.concat(done["blocks"], F.array(done["last"]["seen"])).alias("blocks"))

    start = F.struct(F.struct(F.lit(0).cast("long").alias("at"), none.alias("seen")).alias("last"), F.expr("cast(array() AS array<array<bigint>>)").alias("blocks"))
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(values) / BLOCK).cast("int")), lambda k: F.slice(values, k * BLOCK + 1, F.lit(BLOCK)))
    return F.aggregate(blocks, start, add_block, lambda done: F.flatten(F.concat(done["blocks"], F.array(done["last"]["seen"]))))


def _located(text: Column, pattern: str) -> Column:
    """Matches as an array of (start, end, value, before, after): the texts between matches give the positions."""
    found, between = F.regexp_extract_all(text, F.lit(pattern), 0), F.split(text, pattern)
    gaps = F.arrays_zip(
        F.slice(between, F.lit(1), F.greatest(F.size(between) - 1, F.lit(0))).alias("before"), found.alias("value"),
        F.slice(between, F.lit(2), F.size(between)).alias("after"))

    def span(gap: Column, at: Column) -> Column:
        begin = at + F.char_length(gap["before"])
        return F.struct(begin.alias("start"), (begin + F.char_length(gap["value"])).alias("end"), gap["value"].alias("value"),
                        F.right(gap["before"], F.lit(CONTEXT_CHARS)).alias("before"),
                        F.left(gap["after"], F.lit(CONTEXT_CHARS)).alias("after"))

    def spans(gaps: Column) -> Column:
        lengths = F.transform(gaps, lambda gap: (F.char_length(gap["before"]) + F.char_length(gap["value"])).cast("long"))
        return F.zip_with(gaps, _once(lengths, lambda n: _positions(n, lambda at, length: at + length)), span)

    return _once(gaps, spans)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        doubled = F.substring(digits, -i, F.lit(1)).cast("int") * (2 - i % 2)
        return total + doubled - F.when(doubled > 9, 9).otherwise(0)
    return F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return ~value.rlike(_OVER_255)
    if kind == "card":
        digits = _digits(value)
        return F.when(F.char_length(digits).between(13, 19), _luhn(digits)).otherwise(F.lit(False))
    return F.char_length(_digits(value)).between(9, 15) if kind == "phone" else F.lit(True)


def _base_spans(text: Column) -> Column:
    """All valid formats of a text: (rank of the kind, start, end), by kind and start."""
    def of(rank: int, kind: str) -> Column:
        hint = text.rlike("[0-9]") if kind == "card" else F.contains(text, F.lit(HINTS[kind]))
        spans = F.filter(_located(text, PATTERNS[kind]), lambda s: _valid(kind, s["value"]))
        return F.when(hint, F.transform(spans, lambda s: F.struct(
            F.lit(rank).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))

    lists = [of(rank, kind) for rank, kind in enumerate(KINDS)]
    empty = F.expr("cast(array() AS array<struct<kind:int,start:bigint,end:bigint>>)")
    return F.concat(*[F.coalesce(spans, empty) for spans in lists])


def _certain_kind(value: Column) -> Column:
    """The first kind whose format a part of an identifier has, or NULL."""
    def has(kind: str) -> Column:
        if kind == "email":
            return value.rlike(PATTERNS[kind])
        return F.exists(F.regexp_extract_all(value, F.lit(PATTERNS[kind]), 0), lambda part: _valid(kind, part))

    hints = {kind: F.char_length(value) >= 13 if kind == "card" else F.contains(value, F.lit(HINTS[kind])) for kind in KINDS}
    return F.coalesce(*[F.when(hints[kind], F.when(has(kind), F.lit(rank))) for rank, kind in enumerate(KINDS)])


def _words(text: Column) -> Column:
    bare = F.transform(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: F.regexp_replace(w, r"^[^\p{L}]+|[^\p{L}]+$", ""))
    return F.array_remove(bare, "")


def _contexts(found: Column) -> Column:
    """Lexical patterns around an identifier: the two words before it, and the words on either side."""
    before, after = _words(found["before"]), _words(found["after"])
    last = F.coalesce(F.get(before, F.size(before) - 1), F.lit(""))
    return F.array(F.concat_ws(" ", F.get(before, F.size(before) - 2), last, F.lit("*")),
                   F.concat_ws(" ", last, F.lit("*"), F.coalesce(F.get(after, F.lit(0)), F.lit(""))))


def scan(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, text_key, the certain spans, and every word with a digit or an @, or run of digit groups, with its surroundings."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = F.when(text.rlike("[0-9@]"), _located(text, _IDENTIFIER))
    return docs.select("doc_id", F.xxhash64(text).alias("text_key"), _base_spans(text).alias("base"), found.alias("found"))


def discover(scanned: DataFrame, rounds: int = ROUNDS, min_trust: float = MIN_TRUST, min_seeds: int = MIN_SEEDS) -> DataFrame:
    """Spans found by context alone: doc_id, text_key, kind, start, end."""
    each = scanned.select("doc_id", "text_key", F.explode("found").alias("f"))
    bare = F.regexp_replace(F.lower("f.value"), r"^[^\p{L}0-9+@]+|[^\p{L}0-9]+$", "")
    items = checkpointed(each.select(
        "doc_id", "text_key", "f.start", "f.end", bare.alias("identifier"), _certain_kind(F.col("f.value")).alias("seed"),
        _contexts(F.col("f")).alias("contexts")))
    links = checkpointed(items.select(F.explode("contexts").alias("pattern"), "identifier", "seed").distinct())
    kinds = range(len(KINDS))
    likely = (F.contains("identifier", F.lit("@"))) | (F.char_length(_digits(F.col("identifier"))) >= MIN_DIGITS)
    trust = links.groupBy("identifier").agg(*[F.max((F.coalesce("seed", F.lit(-1)) == k).cast("double")).alias(f"t{k}") for k in kinds])
    seeds = trust.withColumn("is_seed", F.greatest(*[F.col(f"t{k}") for k in kinds]) > 0)
    seeds = checkpointed(seeds.filter(F.col("is_seed") | likely))
    edges = links.select("pattern", "identifier").distinct()
    now = seeds
    for _ in range(rounds):
        scored = edges.join(now, "identifier", "left").groupBy("pattern").agg(
            F.count("*").alias("n"), *[F.sum(F.coalesce(f"t{k}", F.lit(0.0))).alias(f"s{k}") for k in kinds])
        trusted = scored.select("pattern", *[
            F.when(F.col(f"s{k}") >= min_seeds - 0.5, F.col(f"s{k}") / (F.col("n") + 1)).otherwise(F.lit(0.0)).alias(f"p{k}") for k in kinds])
        best = edges.join(trusted.filter(F.greatest(*[F.col(f"p{k}") for k in kinds]) > 0), "pattern").groupBy("identifier").agg(
            *[F.max(f"p{k}").alias(f"b{k}") for k in kinds])
        now = checkpointed(seeds.join(best, "identifier", "left").select("identifier", "is_seed", *[
            F.when(F.col("is_seed"), F.col(f"t{k}")).otherwise(F.coalesce(f"b{k}", F.lit(0.0))).alias(f"t{k}") for k in kinds]))
    top = F.array_max(F.array(*[F.struct(F.col(f"t{k}").alias("trust"), F.lit(-k).alias("kind")) for k in kinds]))
    sure = now.filter(~F.col("is_seed")).select("identifier", top.alias("top")).filter(F.col("top.trust") >= min_trust)
    sure = checkpointed(sure.select(F.col("identifier").alias("known"), (-F.col("top.kind")).alias("kind")))
    return items.filter("seed IS NULL").join(broadcast_if_small(sure), F.col("identifier") == F.col("known")).select(
        "doc_id", "text_key", "kind", "start", "end").distinct()


def _with_discovered(rows: DataFrame, found: DataFrame, text_key: Column) -> DataFrame:
    """Adds the spans found by context as array ``__more``; rows have a doc_id."""
    more = checkpointed(found.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_list(F.struct("kind", "start", "end"))).alias("__more")))
    more = broadcast_if_small(more.select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"), "__more"))
    return rows.join(more, F.col("doc_id").eqNullSafe(F.col("__id")) & (text_key == F.col("__key")), "left").drop("__id", "__key")


def _spelled(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, counts of the certain formats, their digest, and all spans as kind:start:end."""
    scanned = checkpointed(scan(docs))
    rows = _with_discovered(scanned.select("doc_id", "text_key", "base"), discover(scanned), F.col("text_key"))
    apart = F.filter("__more", lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (b["end"] > m["start"])))
    every = F.when(F.col("__more").isNull(), F.col("base")).otherwise(F.sort_array(F.concat("base", apart)))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return rows.select("doc_id", *counts, F.sha2(_spelled(F.col("base")), 256).alias("base_sha256"), _spelled(every).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """The documents with each span replaced by its kind in angle brackets, all other columns unchanged.

    Overlapping spans become one, named after the first. The column n_chars, where there is one, follows the text.
    """
    found = discover(checkpointed(scan(docs)))
    rows = _with_discovered(docs, found, F.xxhash64(F.coalesce("text", F.lit(""))))
    empty = F.expr("cast(array() AS array<struct<kind:int,start:bigint,end:bigint>>)")
    text = F.coalesce("text", F.lit(""))
    by_start = F.transform(F.concat(_base_spans(text), F.coalesce("__more", empty)),
                           lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    rows = rows.withColumn("__found", F.sort_array(by_start))
    names = F.array(*map(F.lit, KINDS))
    length = F.char_length("text").cast("long")
    # A last span without a kind brings the text after all others.
    rows = rows.withColumn("__spans", F.concat("__found", F.array(F.struct(length.alias("start"), length.alias("end"), F.lit(None).cast("int").alias("kind")))))

    def piece(letters: Column) -> Callable[[Column, Column], Column]:
        def of(span: Column, at: Column) -> Column:
            between = F.array_join(F.slice(letters, (at + 1).cast("int"), F.greatest(span["start"] - at, F.lit(0)).cast("int")), "")
            mark = F.when(span["kind"].isNull() | (span["start"] < at), "").otherwise(F.concat(F.lit("<"), F.get(names, span["kind"]), F.lit(">")))
            return F.concat(between, mark)
        return of

    reached = _positions(F.transform("__spans", lambda s: s["end"]), F.greatest)
    clean = rows.withColumn("text", F.when(F.size("__found") > 0, _once(F.split("text", ""), lambda letters: F.array_join(
        F.zip_with("__spans", reached, piece(letters)), ""))).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finds personal data in every document by format and by context."""
    return find_personal_data(read_documents(spark, data_dir))
