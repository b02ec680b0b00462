"""Deduplicate the history to one row per product and timestamp, or per product and period.

The history has a row for every product card ever loaded, so a run may contain a SKU many times and at
different prices. The last loaded row (highest id) is kept. Deduplication runs before any window or
join and uses map-side partial aggregation, which reduces shuffle skew from promoted products.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.operators.groups import latest
from shelfwatch.operators.hot_keys import may_be_hot_key
from shelfwatch.operators.ordered import last_known, time_slice, with_running_aggregates

_SHORT_NAMES = {
    "historical_price": "price",
    "historical_ratings": "ratings",
    "historical_stars": "stars",
}


def with_short_names(history: DataFrame) -> DataFrame:
    """Rename the history's value columns to ``price``, ``ratings`` and ``stars``."""
    return history.withColumnsRenamed(_SHORT_NAMES)


def observations(history: DataFrame) -> DataFrame:
    """Return the ``price`` and ``ratings`` of the row with the highest id per ``sku_id`` and ``created``.

    ``time_slice`` partitions the series of a SKU that is too large for one task, and is otherwise null.
    """
    return history.groupBy("sku_id", "created").agg(
        F.max_by("historical_price", "id").alias("price"),
        F.max_by("historical_ratings", "id").alias("ratings"),
        # Referencing an aggregate blocks predicate pushdown on this column, so plan branches can reuse the shuffle.
        time_slice(
            "created", F.max("id").isNull() | may_be_hot_key(history, ["sku_id"])
        ).alias("time_slice"),
    )


def with_previous_values(df: DataFrame, *columns: str) -> DataFrame:
    """Add ``previous_<column>`` from the SKU's previous observation; ``columns`` must not be null."""
    aggregates = {f"previous_{name}": last_known(F.col(name)) for name in columns}
    return with_running_aggregates(
        df, ["sku_id"], ["created"], F.col("time_slice"), **aggregates
    )


def closing_values(
    history: DataFrame, key: str, period: Column, *value_cols: str
) -> DataFrame:
    """Return ``value_cols`` (by their short names) from the latest row per ``key`` and aliased ``period``.

    The result has at most one row per key and period, so a plain window partitioned by the key is safe from skew.
    """
    return latest(
        with_short_names(history), [key, period], "created", "id", *value_cols
    ).drop("created", "id")


def previous_month_value(value_col: str, *keys: str) -> Column:
    """Return ``value_col`` for the previous calendar month, or null. Rows must be unique by ``keys`` and ``month``."""
    window = Window.partitionBy(*keys).orderBy("month")
    return F.when(
        F.lag("month").over(window) == F.add_months("month", -1),
        F.lag(value_col).over(window),
    )


def product_keywords(skus: DataFrame) -> DataFrame:
    """Return each product's ``keyword``, with its id aliased to the history's join key, ``fk_sku_id``."""
    return skus.selectExpr("id AS fk_sku_id", "keyword")
