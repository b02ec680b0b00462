"""Market reports that run on a data directory. Writes go to a sandbox, leaving the directory unchanged."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.defaults import LOAD_TIME
from shelfwatch.plans.catalog.load import CatalogLoad, load_batch
from shelfwatch.plans.intake.listings import to_listings
from shelfwatch.plans.market import (
    availability,
    bands,
    comparisons,
    listing_stats,
    rivals,
    shares,
    tiers,
)
from shelfwatch.sources.store import Store


def market_share_report(
    spark: SparkSession, data_dir: str, report_time: datetime = LOAD_TIME
) -> DataFrame:
    """Publish each product's share of its keyword's market, estimated from review count times price."""
    return shares.publish_report(Store(spark, data_dir).sandbox(), report_time)


def refresh_market_share(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Load the pending listings, then publish the market share report from the updated tables."""
    store = Store(spark, data_dir).sandbox()
    load_batch(store.read("raw_listings"), store, load_time)
    return shares.publish_report(store, load_time)


def market_share_changes(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Compute how loading the pending listings would change each product's market share."""
    base_store = Store(spark, data_dir)
    sandbox = base_store.sandbox()
    CatalogLoad.begin(base_store.read("raw_listings"), sandbox, load_time).run(
        ["brands", *shares.REPORT_TABLES]
    )
    reports = (
        shares.build_share_report(*store.read_all(*shares.REPORT_TABLES), load_time)
        for store in (base_store, sandbox)
    )
    return shares.compute_share_changes(*reports)


def top_skus_per_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per keyword by estimated revenue."""
    return shares.get_top_products(_load_revenues(Store(spark, data_dir)))


def brand_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate market share by brand and rank the brands within each keyword."""
    store = Store(spark, data_dir)
    return shares.compute_brand_shares(_load_revenues(store), store.read("brands"))


def keyword_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute brand concentration metrics for each keyword's market."""
    store = Store(spark, data_dir)
    return shares.compute_market_concentration(
        _load_revenues(store), store.read("brands")
    )


def monthly_brand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's market share per keyword and month."""
    return shares.compute_monthly_brand_shares(
        *Store(spark, data_dir).read_all("brands", "skus", "sku_history")
    )


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's price quartile within its product name and run, with the quartile's statistics."""
    records = Store(spark, data_dir).read("raw_listings")
    return bands.compute_listing_bands(to_listings(records), records)


def keyword_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each keyword's products into price quartiles and report each quartile's revenue share."""
    return bands.compute_keyword_bands(_load_revenues(Store(spark, data_dir)))


def keyword_price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each keyword's products into budget, mid-range and premium price tiers."""
    return tiers.compute_price_tiers(
        *Store(spark, data_dir).read_all("skus", "sku_prices")
    )


def nearest_price_rival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's closest-priced competitor from another brand."""
    return rivals.find_nearest_competitors(
        *Store(spark, data_dir).read_all("skus", "sku_prices")
    )


def brand_star_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's mean star rating, both unweighted and weighted by review count."""
    return comparisons.compute_brand_ratings(
        *Store(spark, data_dir).read_all("brands", "skus", "sku_ratings")
    )


def unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's price per kilogram or litre."""
    return comparisons.compute_unit_prices(
        *Store(spark, data_dir).read_all("skus", "sku_prices")
    )


def pack_size_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose pack size changed since they were stored, with the resulting unit price change."""
    records, skus, prices = Store(spark, data_dir).read_all(
        "raw_listings", "skus", "sku_prices"
    )
    return comparisons.find_pack_size_changes(to_listings(records), skus, prices)


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a product was missing from scrapes of its keyword and brand, with its price on restock."""
    return availability.find_stockouts(
        to_listings(Store(spark, data_dir).read("raw_listings"))
    )


def keyword_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the product overlap between pairs of search keywords."""
    return listing_stats.compute_keyword_overlaps(
        to_listings(Store(spark, data_dir).read("raw_listings"))
    )


def listing_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate listings by keyword, brand and month with all subtotals, for dashboards."""
    return listing_stats.cube(to_listings(Store(spark, data_dir).read("raw_listings")))


def _load_revenues(store: Store) -> DataFrame:
    return shares.compute_product_revenues(*store.read_all(*shares.REPORT_TABLES))
