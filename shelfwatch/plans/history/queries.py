"""Entry points for running the history reports against a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.defaults import AS_OF
from shelfwatch.plans.history import assortment, demand, price_levels
from shelfwatch.sources.store import Store


def promotion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lift in review growth during discounts, per keyword."""
    return demand.lift_by_keyword(
        *Store(spark, data_dir).read_all("skus", "sku_history")
    )


def revenue_change_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each keyword's monthly change in estimated revenue into price, review, entry and exit effects."""
    return demand.revenue_bridge(
        *Store(spark, data_dir).read_all("skus", "sku_history")
    )


def monthly_review_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly demand per product from its review count growth."""
    return demand.review_growth(Store(spark, data_dir).read("sku_history"))


def assortment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, continued, returned and dropped products per keyword and month."""
    return assortment.monthly_changes(
        *Store(spark, data_dir).read_all("skus", "sku_history")
    )


def stale_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products not seen for over 30 days, with the number of scrape runs for their keyword since then."""
    return assortment.stale_products(
        *Store(spark, data_dir).read_all("skus", "sku_history")
    )


def approx_distinct_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct SKU count for each keyword, per month and overall."""
    return assortment.estimate_distinct_codes(
        *Store(spark, data_dir).read_all("skus", "sku_history")
    )


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price quartiles per keyword over the full history."""
    return price_levels.price_quartiles(
        *Store(spark, data_dir).read_all("skus", "sku_history")
    )


def keyword_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return like-for-like price inflation per keyword as a chained monthly index."""
    return price_levels.chained_monthly_index(
        *Store(spark, data_dir).read_all("skus", "sku_history")
    )


def weekly_fixed_effects_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weekly price index per keyword that controls for the mix of products scraped."""
    return price_levels.fit_weekly_fixed_effects(
        *Store(spark, data_dir).read_all("skus", "sku_history")
    )
