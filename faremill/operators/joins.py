"""Skew-tolerant joins between a large table and a lookup table with few rows per join key."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faremill.sources.storage import materialize

BROADCAST_BYTES = 128 * 2**20
# A hot key gets one salt value per this many rows.
ROWS_PER_SALT = 250_000
# Only the hottest keys are salted. Any key beyond these holds under a ten-thousandth of the rows.
MAX_SALTED_KEYS = 10_000
KEY_BYTES = 32
KEYS_PER_BROADCAST = BROADCAST_BYTES // KEY_BYTES
# A table with at most this many rows per lookup key is cheaper to shuffle than to scan repeatedly.
MAX_SHUFFLED_ROWS_PER_KEY = 8


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    row_bytes: Column | int,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner, left, semi or anti join with a lookup whose rows take at most `row_bytes` each.

    The lookup's size is estimated first. It is broadcast if it is small enough; otherwise a salted join is used.
    `salt_by` is a column or expression on `rows` that varies within a join key.
    """
    lookup = materialize(lookup)
    ((lookup_bytes,),) = lookup.agg(F.sum(F.lit(row_bytes))).collect()
    return join_sized_lookup(rows, lookup, lookup_bytes or 0, keys, salt_by, how)


def join_sized_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    lookup_bytes: int,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join like `join_lookup`, using a precomputed lookup size."""
    if lookup_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), list(keys), how)
    return _salted_join(rows, lookup, list(keys), salt_by, how)


def filter_by_keys(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return the rows whose numeric `key` occurs in `lookup`, which is read repeatedly and should be materialised.

    Shuffle volume depends on the keys, not on the table size. The key range is pushed down to the scan, and the
    keys are broadcast in as many hash buckets of bounded size as needed.
    """
    keys = lookup.select(key).dropna()
    ((key_count, min_key, max_key),) = keys.agg(
        F.count(key), F.min(key), F.max(key)
    ).collect()
    candidates = rows.filter(F.col(key).between(min_key, max_key))
    num_buckets = math.ceil(key_count / KEYS_PER_BROADCAST)
    if num_buckets <= 1:
        return candidates.join(F.broadcast(keys), key, "left_semi")
    if candidates.count() <= MAX_SHUFFLED_ROWS_PER_KEY * key_count:
        return _salted_join(
            candidates,
            keys.distinct(),
            [key],
            F.monotonically_increasing_id(),
            "left_semi",
        )
    buckets = (
        F.broadcast(keys.filter(F.pmod(F.xxhash64(key), num_buckets) == i).distinct())
        for i in range(num_buckets)
    )
    return reduce(
        DataFrame.union,
        (materialize(candidates.join(bucket, key, "left_semi")) for bucket in buckets),
    )


def _salted_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], salt_by: Column | str, how: str
) -> DataFrame:
    """Perform a shuffle join that salts each hot key's rows and replicates its lookup rows once per salt value."""
    salt_counts = rows.groupBy(*keys).agg(
        F.ceil(F.count("*") / ROWS_PER_SALT).alias("salts")
    )
    hot_keys = F.broadcast(
        materialize(
            salt_counts.filter("salts > 1")
            .orderBy(F.desc("salts"))
            .limit(MAX_SALTED_KEYS)
        )
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys, keys, "left").withColumn("salt", salt).drop("salts")

    num_salts = F.coalesce("salts", F.lit(1))
    salted_rows = with_salt(rows, F.pmod(F.xxhash64(salt_by), num_salts))
    replicated_lookup = with_salt(
        lookup, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated_lookup.hint("merge"), [*keys, "salt"], how).drop(
        "salt"
    )
