"""Document fingerprints as bottom-k sketches of word shingles, built from Spark's own functions only.

A sketch keeps the k smallest hashes of a text's distinct five-word shingles. Two sketches estimate how much the
texts resemble each other and how far one contains the other; one alone estimates how many distinct shingles
its text has. Sketches of parts merge into the sketch of the whole. Texts with fewer than k distinct shingles are
compared exactly.

A text with one to four words has one shingle, all of it. NULL and empty texts have an empty sketch, which equals
another empty one and resembles nothing else. Repeated rows get equal sketches; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from feedpulse.llm.frames import read_documents

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
BUCKET_ROWS = 2_000
MAX_BUCKETS = 20_000


def add_sketch(frame: DataFrame, text: str, name: str, size: int = SKETCH_SIZE, width: int = SHINGLE_WORDS) -> DataFrame:
    """Adds the sketch of column ``text``, a sorted array of hashes, as column ``name``."""
    words = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+"), "")
    hashed = frame.withColumn("__words", F.transform(words, lambda word: F.xxhash64(word)))
    at = F.col("__words")
    shingles = F.transform(
        F.slice(at, F.lit(1), F.greatest(F.size(at) - (width - 1), F.lit(1))),
        lambda first, i: F.xxhash64(first, *[F.get(at, i + k) for k in range(1, width)]))
    return hashed.withColumn(name, F.slice(F.sort_array(F.array_distinct(shingles)), 1, size)).drop("__words")


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the distinct shingles of both texts that they have in common."""
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, size)
    common = F.size(F.array_intersect(union, F.array_intersect(a, b)))
    return F.when(F.size(union) == 0, F.lit(1.0)).otherwise(common / F.size(union))


def distinct_shingles(sketch: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below the sketch's size."""
    share = (F.element_at(sketch, size).cast("double") + F.lit(2.0 ** 63)) / F.lit(2.0 ** 64)
    return F.when(F.size(sketch) < size, F.size(sketch).cast("double")).otherwise((size - 1) / share)


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the distinct shingles of ``a`` that ``b`` has too."""
    alike, n_a, n_b = resemblance(a, b, size), distinct_shingles(a, size), distinct_shingles(b, size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), alike * (n_a + n_b) / (1 + alike) / n_a))


def merge_sketches(parts: DataFrame, key: str, sketch: str, size: int = SKETCH_SIZE) -> DataFrame:
    """One sketch per key from the sketches of its parts, which may be many: only the smallest hashes are ever gathered."""
    hashes = parts.select(key, F.explode(sketch).alias("__hash")).distinct()
    smallest = hashes.withColumn("__rank", F.row_number().over(W.partitionBy(key).orderBy("__hash"))).filter(F.col("__rank") <= size)
    return smallest.groupBy(key).agg(F.sort_array(F.collect_list("__hash")).alias(sketch))


def as_text(sketch: Column) -> Column:
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def _in_buckets(docs: DataFrame) -> DataFrame:
    """Deals rows to ranges of doc_id. The largest id of a range also stands, as a guest, behind the range above it.

    So each range holds the successor, in descending order, of each of its rows; the largest of all is also the
    guest of the lowest range. The range bounds are at most ``MAX_BUCKETS`` numbers.
    """
    count, top = docs.agg(F.count("doc_id"), F.max("doc_id")).first()
    buckets = min(MAX_BUCKETS, max(1, count // BUCKET_ROWS))
    cuts = docs.agg(F.percentile_approx("doc_id", [k / buckets for k in range(1, buckets)] or [0.5], 20 * buckets)).first()[0]
    bounds = sorted({*(cuts or []), top} - {None}) if buckets > 1 else [top or 0]
    table = F.expr(f"array({', '.join(f'{b}L' for b in bounds)})")
    steps = F.expr(f"array({', '.join(str(1 << k) for k in reversed(range(len(bounds).bit_length())))})")
    below = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.coalesce(F.get(table, at + step - 1) < F.col("doc_id"), F.lit(False)), at + step).otherwise(at))
    ranged = docs.withColumn("__range", below)
    own = F.struct(F.col("__range").alias("range"), F.lit(False).alias("guest"))
    above = F.struct(((F.col("__range") + 1) % len(bounds)).alias("range"), F.lit(True).alias("guest"))
    is_bound = F.coalesce(F.get(table, F.col("__range")) == F.col("doc_id"), F.lit(False))
    return ranged.withColumn("__seat", F.explode(F.when(is_bound, F.array(own, above)).otherwise(F.array(own)))).select(
        "doc_id", "text", "__seat.range", "__seat.guest")


def compare_edited(docs: DataFrame) -> DataFrame:
    """Sketches each text beside an edited one and beside the next document's.

    The edited text ends in the next document's beginning: its last third, in code points, is replaced by as many from there.
    Next is the next smaller doc_id; the largest follows the smallest.
    """
    in_order = W.partitionBy("range").orderBy("guest", F.col("doc_id").desc_nulls_last(), "text_hash")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    placed = _in_buckets(texts).withColumn("text_hash", F.xxhash64("text"))
    paired = placed.withColumn("next_text", F.lead("text").over(in_order)).withColumn("n_chars", F.char_length("text").cast("long"))
    third = F.floor(F.col("n_chars") / 3).cast("int")
    edited = paired.withColumn("edited", F.concat(
        F.substring("text", F.lit(1), F.col("n_chars").cast("int") - third),
        F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), third)))
    sketched = add_sketch(add_sketch(edited, "text", "sketch"), "edited", "edited_sketch").select(
        "doc_id", "range", "guest", "text_hash", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "sketch", "edited_sketch")
    beside = sketched.withColumn("next_sketch", F.lead("sketch").over(in_order)).filter("NOT guest")
    own, other, after = F.col("sketch"), F.col("edited_sketch"), F.col("next_sketch")
    return beside.select(
        "doc_id", "n_chars", "edited_sha256", as_text(own).alias("fingerprint"), as_text(other).alias("edited_fingerprint"),
        resemblance(own, other).alias("near_edited"), resemblance(own, after).alias("near_next"),
        containment(own, other).alias("contained_in_edited"), distinct_shingles(own).alias("distinct_shingles"))


def run_document_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints every document and its edited text, and compares it with that text and the next document."""
    return compare_edited(read_documents(spark, data_dir))
