"""Streaming jobs that monitor prices per SKU."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.groups import latest, skew_safe_join, union_by_name
from shelfwatch.plans.intake.listings import to_listings
from shelfwatch.sources.scratch import scratch_table
from shelfwatch.sources.store import Store
from shelfwatch.streaming.job import StreamJob, append_deduplicated

_OFFER_COLUMNS = ("sku_id", "created", "price")


def price_drop_alerts(
    records: DataFrame, store: Store, drop_percent: int = 20
) -> StreamJob:
    """Append deduplicated alerts to ``price_drop_alerts`` for prices at least ``drop_percent`` below the stored one."""

    def write_batch(batch: DataFrame, write_id: str) -> None:
        with scratch_table(batch.distinct()) as offers:
            sku_prices = store.read(
                "sku_prices", matching=offers.select("sku_id").distinct()
            )
            latest_prices = latest(
                sku_prices, ["sku_id"], "updated", "id", F.expr("price AS stored_price")
            )
            alerts = (
                skew_safe_join(
                    offers,
                    latest_prices,
                    ["sku_id"],
                    spread_by=["created", "price"],
                    how="inner",
                )
                .filter(f"100L * price <= {100 - drop_percent}L * stored_price")
                .selectExpr(
                    *_OFFER_COLUMNS,
                    "stored_price",
                    "(stored_price - price) / stored_price * 100 AS drop_percent",
                )
            )
            append_deduplicated(
                store.table("price_drop_alerts"), alerts, _OFFER_COLUMNS, write_id
            )

    return StreamJob(
        "price-drop-alerts",
        store,
        to_listings(records).select(*_OFFER_COLUMNS).filter("price > 0"),
        write_batch,
    )


def price_tracker(records: DataFrame, store: Store) -> StreamJob:
    """Maintain each SKU's two latest prices, min and max price, and listing count in ``tracked_prices``.

    The state holds only two timestamps per SKU, since an older one can never become the latest or the previous one.
    """

    def write_batch(batch: DataFrame, write_id: str) -> None:
        table = store.table("tracked_prices")
        with scratch_table(batch) as offers:
            table.upsert(
                _update_price_state(
                    table.read(matching=offers.select("sku_id").distinct()), offers
                ),
                write_id,
            )

    return StreamJob(
        "price-tracker",
        store,
        to_listings(records).select(*_OFFER_COLUMNS),
        write_batch,
    )


def _update_price_state(state: DataFrame, offers: DataFrame) -> DataFrame:
    """Merge new ``offers`` into the price ``state``, breaking timestamp ties by the highest price."""
    stat_columns = ("min_price", "max_price", "listing_count")
    stat_aggs = [
        agg_func(name).alias(name)
        for agg_func, name in zip((F.min, F.max, F.sum), stat_columns, strict=True)
    ]
    price_history = (
        union_by_name(
            [
                state.selectExpr(
                    "sku_id", "last_seen AS created", "price", *stat_columns
                ),
                state.selectExpr(
                    "sku_id", "previous_seen AS created", "previous_price AS price"
                ).dropna(),
                offers.selectExpr(
                    *_OFFER_COLUMNS,
                    "price AS min_price",
                    "price AS max_price",
                    "1L AS listing_count",
                ),
            ]
        )
        .groupBy("sku_id", "created")
        .agg(F.max("price").alias("price"), *stat_aggs)
    )
    # Filtering on the row number lets each task emit at most two rows per SKU.
    latest_prices = (
        price_history.withColumn(
            "age",
            F.expr("row_number() OVER (PARTITION BY sku_id ORDER BY created DESC)"),
        )
        .filter("age <= 2")
        .groupBy("sku_id")
        .agg(
            F.expr("max(if(age = 1, price, NULL)) AS price"),
            F.expr("max(created) AS last_seen"),
            F.expr("max(if(age = 2, price, NULL)) AS previous_price"),
            F.expr("max(if(age = 2, created, NULL)) AS previous_seen"),
        )
    )
    return latest_prices.join(price_history.groupBy("sku_id").agg(*stat_aggs), "sku_id")
