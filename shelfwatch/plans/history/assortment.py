"""Assortment analysis: product churn, stale products and distinct SKU counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.times import month_start, descending_time_key, year_month
from shelfwatch.operators.groups import skew_safe_join
from shelfwatch.operators.ordered import total, with_running_aggregates
from shelfwatch.plans.history.observations import product_keywords
from shelfwatch.sources.scratch import materialize

STALE_AFTER_DAYS = 30

# 2^14 HyperLogLog registers give a standard error below 1 percent.
_SKETCH_BITS = 14


def monthly_changes(skus: DataFrame, history: DataFrame) -> DataFrame:
    """Count products seen (split into new, continued and returned) and dropped, per keyword and month."""
    product_window = Window.partitionBy("fk_sku_id").orderBy("month")
    seen_event_sql = """
        CASE WHEN earlier IS NULL THEN 'first_time'
             WHEN earlier = add_months(month, -1) THEN 'continued'
             ELSE 'returned'
        END"""
    drop_event_sql = "if(later <=> add_months(month, 1), NULL, 'dropped')"
    events = (
        history.select("fk_sku_id", month_start("created").alias("month"))
        .distinct()
        .withColumns(
            {
                "earlier": F.lag("month").over(product_window),
                "later": F.lead("month").over(product_window),
            }
        )
        .join(product_keywords(skus), "fk_sku_id")
        .selectExpr(
            "keyword",
            f"stack(2, month, {seen_event_sql}, add_months(month, 1), {drop_event_sql}) AS (month, event)",
        )
    )
    last_month = history.select(month_start(F.max("created"))).scalar()
    event_types = ("first_time", "continued", "returned", "dropped")
    return (
        events.filter(F.col("event").isNotNull() & (F.col("month") <= last_month))
        .groupBy("keyword", year_month("month").alias("year_month"))
        .agg(
            F.expr("count_if(event != 'dropped') AS seen"),
            *(
                F.expr(f"count_if(event = '{event_type}') AS {event_type}")
                for event_type in event_types
            ),
        )
    )


def with_staleness(
    skus: DataFrame, history: DataFrame, days: int = STALE_AFTER_DAYS
) -> DataFrame:
    """Add each SKU's ``last_seen`` time, and ``is_stale`` if that is over ``days`` before the latest history row."""
    last_seen = history.groupBy("sku_id").agg(F.max("created").alias("last_seen"))
    cutoff = history.selectExpr(f"max(created) - INTERVAL {days} DAYS").scalar()
    return (
        skew_safe_join(skus, last_seen, ["sku_id"], spread_by=["id"])
        .withColumn("last_seen", F.coalesce("last_seen", "created"))
        .withColumn("is_stale", F.coalesce(F.col("last_seen") < cutoff, F.lit(False)))
    )


def stale_products(
    skus: DataFrame, history: DataFrame, days: int = STALE_AFTER_DAYS
) -> DataFrame:
    """Return products not seen for over ``days``, with the number of scrape runs for their keyword since then."""
    stale = materialize(
        with_staleness(skus, history, days)
        .filter("is_stale")
        .select("id", "sku_id", "keyword", "last_seen")
    )
    product_runs = history.select("fk_sku_id", "created").distinct()
    keyword_runs = skew_safe_join(
        product_runs,
        product_keywords(skus),
        ["fk_sku_id"],
        spread_by=["created"],
        how="inner",
    )
    # Union run and last-seen timestamps into one timeline per keyword, then count runs in descending time order.
    timeline = (
        keyword_runs.selectExpr("keyword", "created AS last_seen", "1 AS runs")
        .union(stale.selectExpr("keyword", "last_seen", "0 AS runs"))
        .groupBy("keyword", "last_seen")
        .agg(F.max("runs").alias("runs"))
    )
    run_counts = with_running_aggregates(
        timeline,
        ["keyword"],
        [descending_time_key("last_seen")],
        slice_by=-F.unix_date(F.to_date("last_seen")),
        runs_since=total(F.col("runs")),
    )
    return skew_safe_join(
        stale, run_counts, ["keyword", "last_seen"], spread_by=["id"]
    ).select(*stale.columns, "runs_since")


def estimate_distinct_codes(skus: DataFrame, history: DataFrame) -> DataFrame:
    """Return the exact row count and approximate distinct SKU count per keyword, monthly and over ``all`` months."""
    counts = history.groupBy(
        "fk_sku_id", "sku_id", month_start("created").alias("month")
    ).count()
    keyword_counts = skew_safe_join(
        materialize(counts),
        product_keywords(skus),
        ["fk_sku_id"],
        spread_by=["sku_id"],
        how="inner",
    )
    # Hash the SKUs because the sketch ignores empty strings.
    monthly = keyword_counts.groupBy("keyword", "month").agg(
        F.sum("count").alias("rows"),
        F.hll_sketch_agg(F.xxhash64("sku_id"), _SKETCH_BITS).alias("codes"),
    )
    return (
        monthly.withColumn(
            "year_month", F.explode(F.array(year_month("month"), F.lit("all")))
        )
        .groupBy("keyword", "year_month")
        .agg(
            F.expr("sum(rows) AS row_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(codes)) AS sku_estimate"),
        )
    )
