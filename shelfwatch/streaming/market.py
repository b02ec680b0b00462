"""Streaming jobs that maintain per-keyword metrics using stateful aggregations.

Each micro-batch of changes is materialized to a scratch table exactly once, even if there is nothing left to write,
because an aggregation only commits its state when the batch is evaluated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.revenue import revenue_index
from shelfwatch.operators.groups import latest
from shelfwatch.plans.intake.listings import to_listings
from shelfwatch.plans.market.shares import with_market_share
from shelfwatch.sources.scratch import scratch_table
from shelfwatch.sources.store import Store
from shelfwatch.streaming.job import StreamJob


def daily_keyword_stats(records: DataFrame, store: Store) -> StreamJob:
    """Upsert listing counts and price statistics per keyword and scrape date into ``daily_keyword_stats``."""
    stats = (
        to_listings(records)
        .groupBy("keyword", F.to_date("created").alias("scrape_date"))
        .agg(
            F.count("*").alias("listing_count"),
            F.count("ratings").alias("rated_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.avg("price").alias("mean_price"),
            F.max("created").alias("last_run"),
        )
    )

    def write_batch(batch: DataFrame, write_id: str) -> None:
        with scratch_table(batch) as updates:
            store.table("daily_keyword_stats").upsert(updates, write_id)

    return StreamJob("daily-keyword-stats", store, stats, write_batch)


def market_share(records: DataFrame, store: Store) -> StreamJob:
    """Maintain each product's market share per keyword in ``live_market_share``, based on its latest listing.

    Each micro-batch recomputes only the keywords it contains and upserts only new or changed rows.
    """
    revenues = (
        latest(
            to_listings(records), ["keyword", "sku_id"], "created", "price", "ratings"
        )
        .selectExpr("keyword", "sku_id", "coalesce(ratings, 0) AS ratings", "price")
        .withColumn("revenue_index", revenue_index())
    )

    def write_batch(batch: DataFrame, write_id: str) -> None:
        table = store.table("live_market_share")
        with scratch_table(batch) as updates, scratch_table(
            updates.select("keyword").distinct()
        ) as keywords:
            existing = table.read(matching=keywords)
            unmatched = existing.select(*updates.columns).join(
                updates, ["keyword", "sku_id"], "left_anti"
            )
            recomputed = with_market_share(
                unmatched.unionByName(updates), spread_by=["sku_id"]
            )
            table.upsert(
                recomputed.join(
                    existing, [*updates.columns, "total_revenue"], "left_anti"
                ),
                write_id,
            )

    return StreamJob("market-share", store, revenues, write_batch)
