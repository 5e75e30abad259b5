"""Deterministic pseudo-random numbers.

Values are hashes of a row's key, so unlike ``rand`` they do not depend on row order, partitioning
or task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from corpusmill.functions.columns import as_column

PORTABLE_HASH_RANGE = 2**32


def portable_hash(seed: int, salt: str, key: Column | str) -> Column:
    """Return the first 32 bits of the MD5 of ``<seed>:<salt>:<key>``, reproducible in any tool."""
    digest = F.md5(F.concat(F.lit(f"{seed}:{salt}:"), as_column(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def random_long(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniform signed 64-bit integer. Different salts give independent values."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *keys)


def random_int_below(limit: int, seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniform integer from 0 to ``limit - 1``."""
    return F.pmod(random_long(seed, salt, *keys), F.lit(limit)).cast("int")
