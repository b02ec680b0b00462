"""Incrementally load the five catalog tables from a stream of scraped records, saved pages or JSON lines."""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.defaults import SHOP_URL
from shelfwatch.operators.groups import count_by, latest, skew_safe_join, union_by_name
from shelfwatch.plans.catalog.changes import CURRENT_VALUE_COLUMNS, RECENCY_ORDER
from shelfwatch.plans.catalog.load import IngestFunction, CatalogLoad
from shelfwatch.plans.intake.admission import (
    ingest_classified_lines,
    admit_pages,
    admit_records,
)
from shelfwatch.plans.intake.landing import classify_lines
from shelfwatch.sources.inputs import number_lines
from shelfwatch.sources.scratch import scratch_table
from shelfwatch.sources.store import Store
from shelfwatch.streaming.job import StreamJob

_CURRENT_VALUE_COLUMNS = ("price", "ratings", "stars", "history_rows")


def catalog_load(
    rows: DataFrame,
    store: Store,
    load_time: datetime | None = None,
    admit: IngestFunction = admit_records,
) -> StreamJob:
    """Apply the batch load to each micro-batch, without letting late listings overwrite newer streamed ones.

    The ``latest_listings`` state table tracks the latest listing per SKU, and only that listing is merged into
    prices and ratings. Each micro-batch writes rows only for the SKUs it contains. ``load_time`` defaults to the
    current time. ``admit`` is the ingest function for the input format of ``rows``.
    """

    def write_batch(batch: DataFrame, write_id: str) -> None:
        load = CatalogLoad.begin(
            batch, store, load_time or datetime.now(), write_id, admit
        ).run(["brands", "skus"])
        state_table = store.table("latest_listings")
        with scratch_table(
            latest(load.listings, ["sku_id"], *RECENCY_ORDER)
        ) as batch_latest:
            candidates = state_table.read(
                matching=batch_latest.select("sku_id")
            ).unionByName(batch_latest)
            with scratch_table(
                latest(candidates, ["sku_id"], *RECENCY_ORDER)
            ) as latest_listings:
                state_table.upsert(latest_listings, write_id)
                replace(
                    load, listings=latest_listings.withColumn("listing_no", F.lit(0))
                ).run(CURRENT_VALUE_COLUMNS)
        load.run(["sku_history"])

    return StreamJob("catalog-load", store, rows, write_batch)


def page_load(
    pages: DataFrame,
    store: Store,
    load_time: datetime | None = None,
    shop_url: str = SHOP_URL,
) -> StreamJob:
    """Build a ``catalog_load`` job for a stream of saved pages from the shop at ``shop_url``."""
    return replace(
        catalog_load(pages, store, load_time, partial(admit_pages, shop_url=shop_url)),
        name="page-load",
    )


def landing_load(
    lines: DataFrame, store: Store, load_time: datetime | None = None
) -> StreamJob:
    """Build a ``catalog_load`` job for ``stream_landing_folder`` output or a stream of ``landing_lines``.

    Invalid lines are quarantined, and ``loaded_lines`` records the SKU ID of each valid line.
    """

    def ingest_lines(batch: DataFrame, store: Store, write_id: str) -> DataFrame:
        with scratch_table(
            classify_lines(batch if "line_no" in batch.columns else number_lines(batch))
        ) as classified:
            listings = ingest_classified_lines(classified, store, write_id)
            store.table("loaded_lines").append(
                classified.filter("status = 'valid'"), write_id
            )
        return listings

    return replace(
        catalog_load(lines, store, load_time, ingest_lines), name="landing-load"
    )


def summarise_streamed_skus(store: Store) -> DataFrame:
    """Return each streamed SKU with its stored price, rating and row count per table."""
    skus, prices, ratings, history, latest_listings = (
        store.table(name).read()
        for name in (
            "skus",
            "sku_prices",
            "sku_ratings",
            "sku_history",
            "latest_listings",
        )
    )
    return (
        latest_listings.select("sku_id")
        .join(latest(prices, ["sku_id"], "price"), "sku_id")
        .join(latest(ratings, ["sku_id"], "ratings", "stars"), "sku_id")
        .join(
            count_by(
                "sku_id",
                sku_rows=skus,
                price_rows=prices,
                rating_rows=ratings,
                history_rows=history,
            ),
            "sku_id",
        )
    )


def summarise_streamed_products(
    store: Store, previous_skus: DataFrame, shop_url: str
) -> DataFrame:
    """Return each streamed SKU with its current values and URL, flagged as new if absent from ``previous_skus``."""
    combined_skus = union_by_name(
        [
            store.table("skus").read(),
            previous_skus.selectExpr("sku_id", "true AS was_stored"),
        ]
    )
    products = combined_skus.groupBy("sku_id").agg(
        F.expr("count(was_stored) = 0 AS is_new"), F.min_by("url", "id").alias("url")
    )
    has_shop_url = F.col("url").startswith(shop_url).alias("has_shop_url")
    return (
        summarise_streamed_skus(store)
        .join(products, "sku_id")
        .select(*products.columns, has_shop_url, *_CURRENT_VALUE_COLUMNS)
    )


def summarise_streamed_lines(store: Store) -> DataFrame:
    """Return each non-blank line with either its rejection reason or the current values of its SKU."""
    status = F.expr("if(reason = 'corrupt', reason, 'invalid')")
    rejected = store.table("rejected_lines").read().withColumn("status", status)
    loaded = store.table("loaded_lines").read().withColumn("status", F.lit("valid"))
    loaded = skew_safe_join(
        loaded,
        summarise_streamed_skus(store),
        ["sku_id"],
        spread_by=["batch_id", "line_no"],
    )
    return union_by_name([rejected, loaded]).select(
        "batch_id",
        "line_no",
        "status",
        "reason",
        "json_text",
        "sku_id",
        *_CURRENT_VALUE_COLUMNS
    )
