"""Bucket listings and products into price quartiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.revenue import percentage
from shelfwatch.operators.ordered import with_ntile, with_ntile_for_small_groups

NUM_BANDS = 4
_PRICE_RANGE_SQL = "concat_ws(' - ', min(price), max(price)) AS price_range"


def compute_listing_bands(
    listings: DataFrame, raw_records: DataFrame | None = None
) -> DataFrame:
    """Assign each listing a price ``quartile`` among listings with the same product name and run.

    Each quartile's price range and row count are computed over the whole input, and its average price over all
    quartiles with the same range. Pass the listings' source ``raw_records`` to avoid converting them more than once.
    """
    group_keys = ["product", "created"]
    sort_keys = ["price", "sku_id"]
    sort_keys += [
        name for name in listings.columns if name not in group_keys + sort_keys
    ]
    raw_key_rows = (
        None if raw_records is None else raw_records.select("product", "create_time")
    )
    with_quartiles = with_ntile_for_small_groups(
        listings, group_keys, sort_keys, NUM_BANDS, "quartile", raw_key_rows
    )

    price_range_window = Window.partitionBy("price_range")
    average_price = F.sum("price_sum").over(price_range_window) / F.sum(
        "total_products_in_range"
    ).over(price_range_window)
    bands = (
        with_quartiles.groupBy("quartile")
        .agg(
            F.expr(_PRICE_RANGE_SQL),
            F.expr("count(*) AS total_products_in_range"),
            F.expr("sum(double(price)) AS price_sum"),
        )
        .withColumn("average_price_in_range", average_price)
        .drop("price_sum")
    )
    # Safe to broadcast: there are at most four bands regardless of input size.
    return with_quartiles.join(F.broadcast(bands), "quartile").select(
        *listings.columns, *bands.columns
    )


def compute_keyword_bands(revenues: DataFrame) -> DataFrame:
    """Aggregate ``compute_product_revenues`` output to price range, count and revenue share per keyword and quartile."""
    keyword_revenue = F.sum("revenue_index").over(Window.partitionBy("keyword"))
    products = revenues.select("keyword", "price", "sku_id", "revenue_index")
    return (
        with_ntile(products, ["keyword"], ["price", "sku_id"], NUM_BANDS, "quartile")
        .groupBy("keyword", "quartile")
        .agg(
            F.expr(_PRICE_RANGE_SQL),
            F.count("*").alias("product_count"),
            F.avg("price").alias("average_price"),
            F.sum("revenue_index").alias("revenue_index"),
        )
        .withColumn("proportion", percentage("revenue_index", keyword_revenue))
    )
