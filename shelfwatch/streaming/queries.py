"""Entry points that run the streaming jobs on the available input in a data directory and write to a sandbox."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.defaults import LOAD_TIME
from shelfwatch.sources.inputs import read_stream, stream_landing_folder
from shelfwatch.sources.store import Store
from shelfwatch.streaming import catalog, intake, market, prices


def stream_catalog_load(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Stream raw listings into the five catalog tables and return a summary for each listed SKU."""
    records, store = _open_stream_and_store(spark, data_dir, "raw_listings")
    catalog.catalog_load(records, store, load_time).run()
    return catalog.summarise_streamed_skus(store)


def stream_scrape_load(
    spark: SparkSession,
    data_dir: str,
    shop_url: str = "https://www.market.example",
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Stream a shop's result pages into the five catalog tables and return each listed SKU with its URL."""
    pages, store = _open_stream_and_store(spark, data_dir, "result_pages")
    existing_skus = store.read("skus")
    catalog.page_load(pages, store, load_time, shop_url).run()
    return catalog.summarise_streamed_products(store, existing_skus, shop_url)


def stream_landing_files(
    spark: SparkSession,
    data_dir: str,
    landing_folder: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Stream JSON lines into the five catalog tables and return the load outcome of each line.

    Reads the files in ``landing_folder`` if given, otherwise the ``landing_lines`` table.
    """
    if landing_folder:
        lines = stream_landing_folder(spark, landing_folder)
        store = Store(spark, data_dir).sandbox()
    else:
        lines, store = _open_stream_and_store(spark, data_dir, "landing_lines")
    catalog.landing_load(lines, store, load_time).run()
    return catalog.summarise_streamed_lines(store)


def stream_page_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and validate records from incoming result pages, and update the yield of each scrape run."""
    pages, store = _open_stream_and_store(spark, data_dir, "result_pages")
    intake.page_extraction(pages, store).run()
    return store.table("run_yields").read()


def stream_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each listing exactly once, deduplicating repeated product cards and redelivered records."""
    records, store = _open_stream_and_store(spark, data_dir, "raw_listings")
    intake.distinct_listings(records, store).run()
    return store.table("distinct_listings").read()


def stream_price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when an incoming listing is priced at least 20% below the stored price."""
    records, store = _open_stream_and_store(spark, data_dir, "raw_listings")
    prices.price_drop_alerts(records, store).run()
    return store.table("price_drop_alerts").read()


def stream_price_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each product's latest, previous, min and max price, handling out-of-order listings."""
    records, store = _open_stream_and_store(spark, data_dir, "raw_listings")
    prices.price_tracker(records, store).run()
    return store.table("tracked_prices").read()


def stream_daily_keyword_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily listing counts and price statistics per keyword."""
    records, store = _open_stream_and_store(spark, data_dir, "raw_listings")
    market.daily_keyword_stats(records, store).run()
    return store.table("daily_keyword_stats").read()


def stream_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update market shares per keyword directly from the listings stream."""
    records, store = _open_stream_and_store(spark, data_dir, "raw_listings")
    market.market_share(records, store).run()
    return store.table("live_market_share").read()


def _open_stream_and_store(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[DataFrame, Store]:
    return (
        read_stream(spark, f"{data_dir}/{table}.parquet", table),
        Store(spark, data_dir).sandbox(),
    )
