"""Catalog jobs that run on a data directory. They write to a sandbox and leave the directory unchanged."""

from collections.abc import Mapping
from contextlib import closing
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.defaults import LOAD_TIME, SHOP_URL
from shelfwatch.plans.catalog import archive, backfill, current, repair, summary
from shelfwatch.plans.catalog.load import CatalogLoad, load_batch, load_saved_pages
from shelfwatch.plans.intake.admission import admit_records
from shelfwatch.plans.intake.listings import to_listings
from shelfwatch.schemas import CATALOG_TABLES
from shelfwatch.sources.scratch import create_scratch_folder
from shelfwatch.sources.store import Store, make_timestamped_write_id


def scheduled_scrape_load(
    spark: SparkSession,
    data_dir: str,
    load_time: datetime = LOAD_TIME,
    shop_url: str = SHOP_URL,
) -> DataFrame:
    """Run the scheduled job end to end: parse saved pages into listings and load them into the five tables."""
    store = Store(spark, data_dir).sandbox()
    return load_saved_pages(
        f"{data_dir}/result_pages.parquet", store, load_time, shop_url=shop_url
    ).summary()


def load_catalog(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Load the scraped records into the five tables and summarize the changes to each."""
    return _begin_load(spark, data_dir, load_time).run().summary()


def load_new_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new brands from the listings and return the inserted rows."""
    return _begin_load(spark, data_dir).run(["brands"]).written("brands")


def load_new_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new products from the listings and return the inserted rows with their brand name."""
    load = _begin_load(spark, data_dir).run(["brands", "skus"])
    new_skus = load.written("skus")
    skus_with_brand = current.with_brand_name(new_skus, load.store.read("brands"))
    return skus_with_brand.select("id", "fk_brand_id", "brand", *new_skus.columns[2:])


def upsert_prices(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Upsert the listings into the current prices and label each row as kept, updated or inserted."""
    return (
        _begin_load(spark, data_dir, load_time)
        .run(["brands", "skus", "sku_prices"])
        .outcomes("sku_prices")
    )


def upsert_ratings(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Upsert the listings into the current ratings. A missing review count sets both count and stars to null."""
    return (
        _begin_load(spark, data_dir, load_time)
        .run(["brands", "skus", "sku_ratings"])
        .outcomes("sku_ratings")
    )


def append_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every listing to the price and rating history, and return the appended rows."""
    return (
        _begin_load(spark, data_dir)
        .run(["brands", "skus", "sku_history"])
        .written("sku_history")
    )


def initial_catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five tables in an empty store and summarize the rows related to each product."""
    store = Store(spark, create_scratch_folder(spark))
    load_batch(Store(spark, data_dir).read("raw_listings"), store, LOAD_TIME)
    return summary.rows_per_product(_read_catalog(store))


def resume_interrupted_load(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Simulate recovery: stop a load after the price step, resume it, rerun it, and return row counts per SKU."""
    store = (
        _begin_load(spark, data_dir, load_time)
        .run(["brands", "skus", "sku_prices"])
        .store
    )
    load_batch(store.read("raw_listings"), store, load_time)
    load_batch(store.read("raw_listings"), store, load_time)
    return summary.rows_per_code(_read_catalog(store), load_time)


def backfill_prices_by_batch(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Write the current prices that would result from loading the pending batches sequentially."""
    store = Store(spark, data_dir).sandbox()
    listings = to_listings(store.read("raw_listings"), "batch_id")
    prices = backfill.compute_backfilled_prices(
        listings, store.read("sku_prices"), load_time
    )
    store.table("backfilled_prices").replace(prices, "backfill")
    return store.read("backfilled_prices")


def archive_history_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the deduplicated history in monthly partitions and return a summary per month."""
    store = Store(spark, data_dir).sandbox()
    history = store.read("sku_history")
    archive.archive_history(history, store)
    return archive.archive_summary(history, archive.read_archive(store))


def merge_duplicate_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge products with the same SKU code and report how many rows were reassigned to each surviving record."""
    return repair.merge_duplicate_products(Store(spark, data_dir).sandbox(), "merge")


def repair_current_tables(
    spark: SparkSession, data_dir: str, repair_time: datetime = LOAD_TIME
) -> DataFrame:
    """Repair the current prices and ratings from the history and report the outcome for each SKU."""
    store = Store(spark, data_dir).sandbox()
    return repair.repair_current_values(
        store, repair_time, make_timestamped_write_id("repair", repair_time)
    )


def preview_known_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a load by flagging which tables already contain each SKU in the listings."""
    raw_listings, *existing_tables = Store(spark, data_dir).read_all(
        "raw_listings", "skus", "sku_prices", "sku_ratings"
    )
    return summary.flag_existing_codes(to_listings(raw_listings), *existing_tables)


def current_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalized row per stored product with its brand name, current price and current rating."""
    return current.flat_catalog(
        *Store(spark, data_dir).read_all("brands", "skus", "sku_prices", "sku_ratings")
    )


def _begin_load(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> CatalogLoad:
    store = Store(spark, data_dir).sandbox()
    return CatalogLoad.begin(store.read("raw_listings"), store, load_time)


def _read_catalog(store: Store) -> Mapping[str, DataFrame]:
    return {name: store.read(name) for name in CATALOG_TABLES}
