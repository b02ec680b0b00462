"""Detect hot keys, which have too many rows for a single task.

The most frequent keys are counted in a subquery that reads only the key columns. The resulting index holds up to
``KEYS_PER_PARTITION`` keys per shuffle partition, so at any cluster size an omitted key accounts for only a small
fraction of one task. The predicates built on the index apply to any DataFrame with those key columns.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROWS = 1_000
KEYS_PER_PARTITION = 64

# Maximum group size considered safe for a plain window function.
MAX_WINDOW_ROWS = 20_000


def is_hot(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate that matches hot keys.

    It is false only for keys with at most ``HOT_KEY_ROWS`` rows, or 1/``KEYS_PER_PARTITION`` of an average task's rows.
    """
    return _is_in_hot_key_index(_build_hot_key_index(rows, keys), rows, keys)


def is_hot_counted_now(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Eagerly evaluate ``is_hot`` into a literal list, so multiple jobs can reuse it without recounting the keys."""
    return _key_hash(rows, keys).isin(
        [
            row.key_hash
            for row in _find_hot_keys(rows, keys).take(_hot_key_capacity(rows))
        ]
    )


def may_be_hot_key(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate that is false only for keys known to have at most ``MAX_WINDOW_ROWS`` rows.

    If the keys above that limit overflow the index, the predicate is true for every key.
    """
    hot_key_index = _build_hot_key_index(rows, keys)
    return hot_key_index["overflows"] | _is_in_hot_key_index(hot_key_index, rows, keys)


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _hot_key_capacity(rows: DataFrame) -> int:
    return KEYS_PER_PARTITION * get_shuffle_partitions(rows)


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash ``keys`` after casting them to their types in ``rows``, since the hash depends on the data type."""
    return F.xxhash64(
        *(F.col(key).try_cast(rows.schema[key].dataType.simpleString()) for key in keys)
    )


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    counts = rows.groupBy(_key_hash(rows, keys).alias("key_hash")).count()
    return counts.filter(f"count > {HOT_KEY_ROWS}").orderBy(F.desc("count"), "key_hash")


def _build_hot_key_index(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Build a scalar subquery of hot key hashes, split into buckets (``lanes``) so each lookup scans only a few."""
    capacity = _hot_key_capacity(rows)
    num_buckets = math.isqrt(capacity)
    buckets_sql = f"transform(sequence(0, {num_buckets - 1}), lane -> filter(hashes, hash -> pmod(hash, {num_buckets}) = lane))"
    return (
        _find_hot_keys(rows, keys)
        .limit(capacity)
        .selectExpr(
            "collect_list(key_hash) AS hashes",
            f"count_if(count > {MAX_WINDOW_ROWS}) = {capacity} AS overflows",
        )
        .selectExpr(f"struct({buckets_sql} AS lanes, overflows)")
        .scalar()
    )


def _is_in_hot_key_index(
    listed: Column, rows: DataFrame, keys: Sequence[str]
) -> Column:
    key_hash = _key_hash(rows, keys)
    bucket = F.pmod(key_hash, F.lit(math.isqrt(_hot_key_capacity(rows)))).cast("int")
    return F.array_contains(F.get(listed["lanes"], bucket), key_hash)
