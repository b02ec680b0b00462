"""Detect stockouts: periods when previously listed products were missing from the listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.times import descending_time_key
from shelfwatch.operators.groups import skew_safe_join
from shelfwatch.operators.ordered import (
    int_range_bucket,
    last_known,
    total,
    with_running_aggregates,
)
from shelfwatch.sources.scratch import materialize

_SHELF_KEYS = ("keyword", "brand")


def find_stockouts(listings: DataFrame) -> DataFrame:
    """Return one row per streak of scrapes in which a shelf (keyword and brand) lacked a previously listed SKU.

    A shelf's scrapes are its distinct listing timestamps. They are numbered sequentially, so a stockout is a gap
    in the scrape numbers of a SKU's observations. This avoids generating a row for every missed scrape.
    """
    observations = materialize(
        listings.groupBy(*_SHELF_KEYS, "sku_id", "created").agg(
            F.max("price").alias("price")
        )
    )
    scrapes = with_running_aggregates(
        observations.select(*_SHELF_KEYS, "created").distinct(),
        _SHELF_KEYS,
        [descending_time_key("created")],
        slice_by=-F.unix_date(F.to_date("created")),
        visits_left=total(F.lit(1)),
        next_visit=last_known(F.col("created")),
    )
    numbered = materialize(
        skew_safe_join(
            observations,
            materialize(scrapes),
            [*_SHELF_KEYS, "created"],
            spread_by=["sku_id"],
        )
    )
    next_observation = last_known(F.struct("visits_left", "created", "price"))
    return (
        with_running_aggregates(
            numbered,
            [*_SHELF_KEYS, "sku_id"],
            ["visits_left"],
            int_range_bucket("visits_left"),
            back=next_observation,
        )
        .selectExpr(
            *(*_SHELF_KEYS, "sku_id"),
            "next_visit AS first_missed",
            "visits_left - coalesce(back.visits_left + 1, 0) AS missed_visits",
            "created AS last_seen",
            "price AS last_price",
            "back.created AS back_at",
            "back.price AS back_price",
        )
        .filter("missed_visits > 0")
    )
