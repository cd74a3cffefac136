"""Deterministic pseudorandom numbers, derived from a row's values rather than its position in a file."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGEST_UPPER_BOUND = "g"


def in_hash_sample(key_col: str, fraction: float) -> Column:
    """Check whether the first 32 bits of the key's MD5, scaled to [0, 1), are below the sampling fraction.

    The sample is reproducible in any engine. Hex digests sort in numeric order, so the
    digest is compared as a string.
    """
    threshold = math.ceil(fraction * 2**32)
    return F.md5(F.col(key_col).cast("string")) < (
        f"{threshold:08x}" if threshold < 2**32 else _DIGEST_UPPER_BOUND
    )


def seeded_hash(seed: int | str, *columns: Column | str) -> Column:
    """Return a 64-bit hash that depends only on the seed and the columns."""
    return F.xxhash64(F.lit(seed), *columns)


def uniform(bits: Column) -> Column:
    """Map random bits to a uniform value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(bits, 12) + 0.5) / float(2**52)
