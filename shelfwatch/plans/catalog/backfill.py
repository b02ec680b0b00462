"""Backfill prices from multiple pending batches at once."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.times import time_literal
from shelfwatch.operators.groups import skew_safe_join, union_by_name
from shelfwatch.sources.scratch import materialize


def compute_backfilled_prices(
    listings: DataFrame, prices: DataFrame, load_time: datetime
) -> DataFrame:
    """Compute the prices that would result from upserting each batch of ``listings`` in ascending ``batch_id`` order.

    Batches are not replayed, as only two matter per SKU: the first determines the rows inserted for a new
    SKU, and the last sets the price of every row that existed before it, even if its data arrived late.
    """
    incoming_prices = materialize(
        listings.select("sku_id", "batch_id", "created", "price").distinct()
    )
    # Existing rows have a null batch_id, which sorts before every batch.
    all_prices = union_by_name(
        [prices.select("id", "sku_id", "price", "created", "updated"), incoming_prices]
    )
    batch_bounds = all_prices.groupBy("sku_id").agg(
        F.expr("min(struct(batch_id)).batch_id AS first_batch_id"),
        F.expr("max(struct(batch_id, created, price)) AS last"),
    )
    is_overwritten = F.expr("last.batch_id IS DISTINCT FROM batch_id")
    return (
        skew_safe_join(
            all_prices,
            batch_bounds,
            ["sku_id"],
            spread_by=["id", "batch_id", "created", "price"],
        )
        .filter("batch_id <=> first_batch_id")
        .select(
            "sku_id",
            F.when(is_overwritten, F.col("last.price"))
            .otherwise(F.col("price"))
            .alias("price"),
            "created",
            F.coalesce(
                F.when(is_overwritten, time_literal(load_time)), "updated", "created"
            ).alias("updated"),
            F.col("last.batch_id").alias("last_batch_id"),
        )
    )
