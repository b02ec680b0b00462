"""Normalise star ratings and pack sizes into comparable numeric metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.listing_text import pack_size, star_value
from shelfwatch.operators.groups import latest, skew_safe_join
from shelfwatch.plans.catalog.current import (
    current_prices,
    current_ratings,
    with_brand_name,
)

# A price without cents is stored 100x too small. A ratio beyond 10x, the log-scale midpoint, counts as a unit mismatch.
MAX_PLAUSIBLE_PRICE_FACTOR = 10


def compute_brand_ratings(
    brands: DataFrame, skus: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Compute each brand's unweighted and review-weighted mean rating over products with reviews and parseable stars."""
    return (
        with_brand_name(skus, brands)
        .join(current_ratings(ratings), "id", "left")
        .withColumn("score", F.when(F.col("ratings") > 0, star_value("stars")))
        .withColumn("reviews", F.expr("if(score IS NULL, 0, ratings)"))
        .groupBy("brand")
        .agg(
            F.expr("count(*) AS product_count"),
            F.expr("count(score) AS rated_products"),
            F.expr("sum(reviews) AS review_count"),
            F.expr("avg(score) AS mean_stars"),
            F.expr("try_divide(sum(score * reviews), sum(reviews)) AS weighted_stars"),
        )
    )


def compute_unit_prices(skus: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each product's current price per kilogram or litre, or null if it lacks a price or a weight or volume."""
    return (
        skus.withColumn("pack", pack_size("base_size"))
        .join(current_prices(prices), "id", "left")
        .selectExpr(
            "id",
            "keyword",
            "base_size",
            "price",
            "pack.*",
            "price / pack.quantity AS unit_price",
        )
    )


def find_pack_size_changes(
    listings: DataFrame, skus: DataFrame, prices: DataFrame
) -> DataFrame:
    """Find priced products whose latest listing has the same unit as the stored row but a different quantity.

    A smaller pack at the same price is a price increase that the price history doesn't show. Only listings newer
    than the stored row are considered. ``price_units_differ`` flags a unit price change so large that one price
    must be in euros and the other in cents; ``unit_price_change_percent`` is null in that case.
    """
    latest_listings = latest(
        listings, ["sku_id"], "created", "price", "base_size"
    ).select(
        "sku_id",
        F.expr("created AS listed_at"),
        F.expr("price AS listed_price"),
        pack_size("base_size").alias("new"),
    )
    stored_products = skus.join(current_prices(prices), "id").withColumn(
        "old", pack_size("base_size")
    )
    return (
        skew_safe_join(
            stored_products, latest_listings, ["sku_id"], spread_by=["id"], how="inner"
        )
        .withColumn("growth", F.expr("new.quantity / old.quantity"))
        # Use a tolerance: the same quantity written two ways can differ by floating-point error.
        .filter(
            "listed_at > created AND new.base_unit = old.base_unit AND abs(growth - 1) > 1e-9"
        )
        .withColumn("factor", F.expr("try_divide(listed_price, price) / growth"))
        .withColumn(
            "price_units_differ",
            F.expr(f"(abs(ln(factor)) > ln({MAX_PLAUSIBLE_PRICE_FACTOR})) IS TRUE"),
        )
        .selectExpr(
            *("id", "sku_id", "product", "listed_at", "old.base_unit"),
            "old.quantity AS stored_quantity",
            "new.quantity AS listed_quantity",
            "price AS stored_price",
            "listed_price",
            "(growth - 1) * 100 AS quantity_change_percent",
            "if(price_units_differ, NULL, (factor - 1) * 100) AS unit_price_change_percent",
            "price_units_differ",
        )
    )
