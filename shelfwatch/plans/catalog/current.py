"""Products with their brand name, current price and current rating."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.defaults import UNKNOWN_BRAND
from shelfwatch.operators.groups import latest, skew_safe_join


def current_prices(prices: DataFrame) -> DataFrame:
    """Return ``price`` and ``price_updated`` from the most recently updated row for each product ``id``."""
    latest_prices = latest(prices, ["fk_sku_id"], "updated", "id", "price")
    return latest_prices.selectExpr(
        "fk_sku_id AS id", "price", "updated AS price_updated"
    )


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Return ``ratings`` and ``stars``, even if null, from the most recently updated row for each product ``id``."""
    latest_ratings = latest(ratings, ["fk_sku_id"], "updated", "id", "ratings", "stars")
    return latest_ratings.selectExpr("fk_sku_id AS id", "ratings", "stars")


def with_brand_name(
    df: DataFrame,
    brands: DataFrame,
    spread_by: str = "id",
    unmatched: str | None = UNKNOWN_BRAND,
) -> DataFrame:
    """Add ``brand`` by joining on ``fk_brand_id``, defaulting to ``unmatched`` when no brand is found."""
    joined = skew_safe_join(
        df,
        brands.selectExpr("id AS fk_brand_id", "brand"),
        ["fk_brand_id"],
        [spread_by],
    )
    return joined.withColumn("brand", F.coalesce("brand", F.lit(unmatched)))


def flat_catalog(
    brands: DataFrame, skus: DataFrame, prices: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Denormalize the catalog to exactly one row per product, with nulls for a missing brand, price or rating."""
    return (
        with_brand_name(skus, brands, unmatched=None)
        .select("id", "sku_id", "keyword", "product", "base_size", "brand")
        .join(current_prices(prices), "id", "left")
        .join(current_ratings(ratings), "id", "left")
    )
