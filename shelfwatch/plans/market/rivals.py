"""Find each product's nearest competitor by price."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.groups import skew_safe_join, with_group_aggregates
from shelfwatch.operators.ordered import (
    RunningAggregate,
    int_range_bucket,
    last_known,
    with_running_aggregates,
)
from shelfwatch.plans.catalog.current import current_prices
from shelfwatch.sources.scratch import materialize

_PRICE_LEVEL_KEYS = ("keyword", "price")


def find_nearest_competitors(skus: DataFrame, prices: DataFrame) -> DataFrame:
    """For each priced product, find the closest-priced product with the same keyword and a different brand.

    Ties are broken by lower price, then lowest ID. To avoid a pairwise self-join, each price level gets up to six
    candidates: the nearest offer and the nearest from a second brand at, below and above that price. These
    always include a product's nearest competitor, regardless of its brand.
    """
    products = materialize(
        skus.join(current_prices(prices), "id").select(
            "id", *_PRICE_LEVEL_KEYS, "fk_brand_id"
        )
    )
    sort_key_sql = "offer -> struct(abs(bigint(offer.price) - price) AS distance, offer.price, offer.id)"
    competitor_sql = f"array_min(transform(filter(offers, offer -> offer.brand != fk_brand_id), {sort_key_sql}))"
    return (
        skew_safe_join(
            products,
            _collect_neighbouring_offers(_aggregate_price_levels(products)),
            _PRICE_LEVEL_KEYS,
            spread_by=["id"],
        )
        .withColumn("rival", F.expr(competitor_sql))
        .selectExpr(
            "id",
            *_PRICE_LEVEL_KEYS,
            "rival.id AS rival_id",
            "rival.price AS rival_price",
            "bigint(rival.price) - price AS price_gap",
        )
    )


def _aggregate_price_levels(products: DataFrame) -> DataFrame:
    """Return each price level's lowest-ID offer (``first``) and lowest-ID offer from another brand (``second``)."""
    offers = products.withColumn(
        "offer", F.expr("struct(id, price, fk_brand_id AS brand)")
    )
    return materialize(
        with_group_aggregates(
            offers, _PRICE_LEVEL_KEYS, spread_by=["id"], first=F.min("offer")
        )
        .groupBy(*_PRICE_LEVEL_KEYS, "first")
        .agg(F.expr("min(if(offer.brand != first.brand, offer, NULL)) AS second"))
    )


def _collect_neighbouring_offers(price_levels: DataFrame) -> DataFrame:
    """Collect each price level's own two ``offers`` plus the two nearest from distinct brands in each direction."""

    def scan_price_levels(df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        return with_running_aggregates(
            df, ["keyword", "side"], ["step"], int_range_bucket("step"), **aggregates
        )

    with_directions = price_levels.selectExpr(
        "*", "explode(array(1L, -1L)) AS side"
    ).withColumn("step", F.expr("side * price"))
    with_nearest = scan_price_levels(
        with_directions, nearest=last_known(F.col("first"))
    )
    # A single-brand level uses the preceding level's first offer as its second, unless the brands match.
    # In that case it stays null, so the preceding level's second offer is forward-filled.
    second_offer = F.expr(
        "coalesce(second, if(nearest.brand != first.brand, nearest, NULL))"
    )
    return (
        scan_price_levels(with_nearest, next_nearest=last_known(second_offer))
        .groupBy(*_PRICE_LEVEL_KEYS)
        .agg(
            F.expr(
                "flatten(collect_list(array(first, second, nearest, next_nearest))) AS offers"
            )
        )
    )
