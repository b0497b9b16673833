"""Stable user buckets from an unsigned 64-bit xxHash64 with seed 0."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's xxhash64 starts from seed 42 and chains each argument's hash as the
# seed of the next. The 8-byte value below hashes to 0 under seed 42, so
# chaining it first hashes the following 8-byte id with seed 0.
SEED0_PREFIX = -365884300664092260


def xxhash64_seed0(col: Column) -> Column:
    """Signed xxHash64 (seed 0) of a bigint's 8-byte little-endian encoding."""
    return F.xxhash64(F.lit(SEED0_PREFIX).cast("bigint"), col.cast("bigint"))


def unsigned_mod(h: Column, m: int) -> Column:
    """Remainder of the unsigned reading of a signed 64-bit hash modulo m."""
    wrap = (2 ** 64) % m
    return F.pmod(F.pmod(h, F.lit(m)) + F.when(h < 0, F.lit(wrap)).otherwise(F.lit(0)), F.lit(m))


def hash_bucket(col: Column, buckets: int) -> Column:
    """The user's bucket: unsigned seed-0 xxHash64 of the id modulo ``buckets``."""
    return unsigned_mod(xxhash64_seed0(col), buckets).cast("int")
