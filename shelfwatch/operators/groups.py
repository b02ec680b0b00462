"""Skew-safe group aggregations and joins."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.hot_keys import is_hot, get_shuffle_partitions
from shelfwatch.operators.sizes import has_small_input, is_broadcastable

MIN_SALTS = 32


def latest(
    df: DataFrame, keys: Sequence[Column | str], *columns: Column | str
) -> DataFrame:
    """Return the maximum tuple of ``columns`` per key, compared left to right with nulls lowest.

    Uses an aggregate rather than a window, so each task shuffles only one row per key regardless of skew.
    """
    latest_df = df.groupBy(*keys).agg(F.max(F.struct(*columns)).alias("_winner"))
    return latest_df.select(*latest_df.columns[:-1], "_winner.*")


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    hot: Column | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has few rows per key, without sending a hot key to a single task.

    Uses a plain join if ``df`` is small, or a broadcast join if ``lookup_df`` is verified to be small. Otherwise,
    hot keys are salted with a hash of ``spread_by``, which should distinguish rows within a key, and their lookup
    rows are replicated for every salt. Salting also gives each side its own shuffle, which adaptive query execution
    needs to split any remaining skew. Hot keys are detected by counting unless the ``hot`` predicate is provided.
    """
    if has_small_input(df):
        return df.join(lookup_df, list(keys), how)
    if is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)

    hot = is_hot(df, keys) if hot is None else hot
    num_salts = F.when(hot, max(MIN_SALTS, get_shuffle_partitions(df))).otherwise(1)
    salted_df = df.withColumn("_salt", F.pmod(F.hash(*spread_by), num_salts))
    salted_lookup_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(salted_lookup_df, [*keys, "_salt"], how).drop("_salt")


def with_group_aggregates(
    input_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Add group aggregates to each row, as a skew-safe alternative to a window. Keys must not be null."""
    input_df = filter_non_null_keys(input_df, keys)
    aggregated_df = input_df.groupBy(*keys).agg(
        *(agg_expr.alias(name) for name, agg_expr in aggregates.items())
    )
    return skew_safe_join(input_df, aggregated_df, keys, spread_by)


def filter_non_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter out null ``keys`` before joining ``df`` to a DataFrame derived from it.

    Otherwise Spark infers this filter on only one side, which prevents the two sides from reusing a shuffle.
    """
    return df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_by(key: str, *flags: str, **tables: DataFrame) -> DataFrame:
    """Count the rows in each of ``tables`` for every ``key`` value found in any of them, using a single shuffle.

    ``flags`` names boolean columns present in some of the tables. Their true values are counted in the same scan.
    """
    tagged_df = union_by_name(
        df.selectExpr(
            key, f"'{name}' AS source", *(flag for flag in flags if flag in df.columns)
        )
        for name, df in tables.items()
    )
    conditions = {name: f"source = '{name}'" for name in tables} | {
        flag: flag for flag in flags
    }
    return tagged_df.groupBy(key).agg(
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        )
    )


def content_digest(df: DataFrame) -> str:
    """Return a short, order-independent fingerprint of the rows in ``df``. Collisions are very unlikely."""
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    row_count, hash_sum = df.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(38, 0)"))
    ).first()
    return f"{row_count}.{hash_sum or 0}"
