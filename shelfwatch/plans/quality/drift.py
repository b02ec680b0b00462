"""Detect values that are inconsistent with other tables or with the product's own history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.times import descending_time_key
from shelfwatch.operators.groups import latest, skew_safe_join, union_by_name
from shelfwatch.operators.hot_keys import may_be_hot_key
from shelfwatch.operators.medians import medians_of_counts, value_counts
from shelfwatch.operators.ordered import last_known, time_slice, with_running_aggregates
from shelfwatch.plans.history.observations import with_short_names
from shelfwatch.sources.scratch import materialize

TRACKED_ATTRIBUTES = ("product", "url", "img_url", "base_size")


def detect_price_drift(prices: DataFrame, history: DataFrame) -> DataFrame:
    """Find current prices that differ from their SKU's latest history row, or whose SKU has no history."""
    latest_history = latest(
        history, ["sku_id"], "created", "id", "historical_price"
    ).selectExpr(
        "sku_id", "historical_price AS history_price", "created AS history_created"
    )
    return (
        skew_safe_join(prices, latest_history, ["sku_id"], spread_by=["id"])
        .filter("price IS DISTINCT FROM history_price")
        .select("id", "sku_id", "price", "updated", "history_price", "history_created")
    )


def verify_advertised_reductions(
    reductions: DataFrame, history: DataFrame, run_times: DataFrame
) -> DataFrame:
    """Check each distinct advertised reduction from ``old_price`` to ``price`` against the price history.

    ``history_price`` is the SKU's latest price strictly before the reduction was first shown. History rows from the
    ``run_times`` of the pages being checked are excluded, so loading those pages doesn't change the result.
    ``verdict`` is ``unknown`` if there is no such price, ``no_reduction`` if ``price`` isn't below it, ``overstated``
    if ``old_price`` is above it, and ``real`` otherwise.
    """
    excluded_runs = materialize(run_times.toDF("created").distinct())
    history = skew_safe_join(
        history, excluded_runs, ["created"], spread_by=["id"], how="left_anti"
    )
    claims = reductions.groupBy("sku_id", "price", "old_price").agg(
        F.count("*").alias("cards"), F.min("run_time").alias("first_shown")
    )
    verdict_sql = """
        CASE WHEN history_price IS NULL THEN 'unknown'
             WHEN price >= history_price THEN 'no_reduction'
             WHEN old_price > history_price THEN 'overstated'
             ELSE 'real'
        END AS verdict"""
    lookups = materialize(
        claims.withColumn("created", F.expr("first_shown - INTERVAL 1 MICROSECOND"))
    )
    with_history_price = with_price_as_of(lookups, history).withColumnRenamed(
        "previous_price", "history_price"
    )
    return with_history_price.selectExpr(*claims.columns, "history_price", verdict_sql)


def detect_attribute_drift(listings: DataFrame, skus: DataFrame) -> DataFrame:
    """Find stored names, URLs, image URLs and sizes that match none of the SKU's latest listings."""
    attributes = list(TRACKED_ATTRIBUTES)
    variants = listings.groupBy("sku_id", *attributes).agg(
        F.max("created").alias("shown_at")
    )
    listed_values = materialize(
        variants.unpivot(["sku_id", "shown_at"], attributes, "column_name", "value")
        .groupBy("sku_id", "column_name", "value")
        .agg(F.max("shown_at").alias("shown_at"))
    )
    sort_key = F.struct(descending_time_key("shown_at"), F.isnull("value"), "value")
    latest_values = listed_values.groupBy("sku_id", "column_name").agg(
        F.min(sort_key)["value"].alias("listed_value"),
        F.max("shown_at").alias("listed_at"),
    )
    # Wrap the values in an array to make the join null-safe.
    last_seen = listed_values.selectExpr(
        "sku_id", "column_name", "array(value) AS boxed", "shown_at"
    )
    stored = skus.unpivot(["id", "sku_id"], attributes, "column_name", "stored_value")
    stored = stored.withColumn("boxed", F.array("stored_value"))
    stored = skew_safe_join(
        stored, last_seen, ["sku_id", "column_name", "boxed"], spread_by=["id"]
    )
    return (
        skew_safe_join(
            stored,
            latest_values,
            ["sku_id", "column_name"],
            spread_by=["id"],
            how="inner",
        )
        .filter("shown_at IS DISTINCT FROM listed_at")
        .select(
            "id", "column_name", "sku_id", "stored_value", "listed_value", "listed_at"
        )
    )


def detect_price_jumps(
    listings: DataFrame, history: DataFrame, factor: int = 2
) -> DataFrame:
    """Find listed prices at least ``factor`` times above or below the historical price as of the listing time."""
    return (
        with_price_as_of(
            materialize(listings.select("sku_id", "created", "price").distinct()),
            history,
        )
        .filter("previous_price > 0")
        .filter(
            f"price >= {factor}L * previous_price OR {factor}L * price <= previous_price"
        )
        .withColumn("ratio", F.expr("price / previous_price"))
    )


def with_price_as_of(df: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``previous_price`` and ``previous_created`` from the SKU's latest history row at or before ``created``.

    This as-of join avoids a range join by unioning both sides into one timeline per SKU and forward-filling the
    price. History up to the earliest timestamp in ``df`` is first collapsed to one row per SKU.
    """
    clamped_time = F.greatest("created", df.select(F.min("created")).scalar())
    snapshots = latest(
        history.withColumn("moment", clamped_time),
        ["sku_id", "moment"],
        "created",
        "id",
        "historical_price",
    )
    snapshots = snapshots.selectExpr(
        "sku_id", "moment AS created", "created AS seen", "historical_price"
    )
    timeline = union_by_name([snapshots, df]).withColumn("asks", F.isnull("seen"))
    is_hot_key = may_be_hot_key(
        history.select("sku_id").union(df.select("sku_id")), ["sku_id"]
    )
    fill_aggs = {
        "previous_price": last_known(F.col("historical_price")),
        "previous_created": last_known(F.col("seen")),
    }
    filled = with_running_aggregates(
        timeline,
        ["sku_id"],
        ["created", "asks"],
        time_slice("created", is_hot_key),
        **fill_aggs,
    )
    return filled.filter("asks").select(*df.columns, *fill_aggs)


def detect_price_outliers(
    history: DataFrame, factor: int = 3, min_rows: int = 5
) -> DataFrame:
    """Find history rows whose price is more than ``factor`` times above or below their SKU's median.

    Each distinct SKU and price pair is checked once, and the few outliers are then joined back to the history.
    """
    history_rows = with_short_names(history)
    price_counts = materialize(value_counts(history_rows, ["sku_id"], "price"))
    sku_medians = medians_of_counts(price_counts, ["sku_id"], "price").filter(
        f"group_rows >= {min_rows} AND median > 0"
    )
    outliers = materialize(
        skew_safe_join(
            price_counts, sku_medians, ["sku_id"], spread_by=["price"], how="inner"
        )
        .filter(f"price > {factor} * median OR {factor}L * price < median")
        .select("sku_id", "price", "median")
    )
    return skew_safe_join(
        history_rows, outliers, ["sku_id", "price"], spread_by=["id"], how="inner"
    ).selectExpr(
        "id",
        "sku_id",
        "created",
        "price",
        "median AS median_price",
        "price / median AS ratio",
    )
