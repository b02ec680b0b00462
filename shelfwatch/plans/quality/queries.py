"""Data quality queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.plans.intake.listings import to_listings
from shelfwatch.plans.intake.pages import extract_strikethrough_prices
from shelfwatch.plans.quality import deliveries, drift, integrity, profile
from shelfwatch.schemas import CATALOG_TABLES
from shelfwatch.sources.store import Store


def batch_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected, duplicate, unrated and unbranded records per batch."""
    return deliveries.build_quality_report(Store(spark, data_dir).read("raw_listings"))


def resent_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches that duplicate an earlier batch and would be loaded into the history twice."""
    return deliveries.find_duplicate_batches(
        Store(spark, data_dir).read("raw_listings")
    )


def late_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches that arrived after newer data and would overwrite current prices with stale ones."""
    return deliveries.late(
        to_listings(Store(spark, data_dir).read("raw_listings"), "batch_id")
    )


def batch_sku_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKUs with conflicting brands, names or prices within a batch."""
    return deliveries.find_sku_conflicts(
        to_listings(Store(spark, data_dir).read("raw_listings"), "batch_id")
    )


def price_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which price strings digits-only parsing converts to the wrong value in cents."""
    return deliveries.validate_price_texts(Store(spark, data_dir).read("raw_listings"))


def keyword_scrape_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and how recently each search keyword was scraped."""
    records, keywords = Store(spark, data_dir).read_all(
        "raw_listings", "search_keywords"
    )
    return profile.compute_keyword_coverage(to_listings(records), keywords)


def frequent_listing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKU IDs, brands and image URLs that occur in at least 1 percent of all records."""
    return profile.find_frequent_values(Store(spark, data_dir).read("raw_listings"))


def listing_audit_sample(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of 25 listings per keyword for manual review."""
    return profile.sample_for_audit(
        to_listings(Store(spark, data_dir).read("raw_listings")), seed=seed
    )


def duplicate_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate brand names and SKU IDs in the catalog."""
    store = Store(spark, data_dir)
    return integrity.find_duplicate_keys(
        *store.read_all("brands", "skus", "sku_prices", "sku_ratings")
    )


def unresolved_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned rows that reference a missing brand or SKU."""
    return integrity.find_orphaned_rows(
        *Store(spark, data_dir).read_all(*CATALOG_TABLES)
    )


def current_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current prices that are inconsistent with the history due to lost or out-of-order updates."""
    return drift.detect_price_drift(
        *Store(spark, data_dir).read_all("sku_prices", "sku_history")
    )


def sku_attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored SKUs whose name, URL, image or size has changed since the initial load."""
    records, skus = Store(spark, data_dir).read_all("raw_listings", "skus")
    return drift.detect_attribute_drift(to_listings(records), skus)


def incoming_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming listings whose price doubled or halved relative to the history as of their scrape time."""
    records, history = Store(spark, data_dir).read_all("raw_listings", "sku_history")
    return drift.detect_price_jumps(to_listings(records), history)


def advertised_reductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check strikethrough prices on saved pages against the latest preceding price in the history."""
    pages, history = Store(spark, data_dir).read_all("result_pages", "sku_history")
    return drift.verify_advertised_reductions(
        extract_strikethrough_prices(pages), history, pages.select("run_time")
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find history rows whose price is an outlier for the SKU, usually due to a parsing error."""
    return drift.detect_price_outliers(Store(spark, data_dir).read("sku_history"))
