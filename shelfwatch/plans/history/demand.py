"""Demand estimates based on review count growth."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.times import SECONDS_PER_DAY, month_start, year_month
from shelfwatch.plans.history.observations import (
    closing_values,
    previous_month_value,
    product_keywords,
    with_previous_values,
)
from shelfwatch.plans.history.prices import is_reduced, with_usual_price


def review_growth(history: DataFrame) -> DataFrame:
    """Return each SKU's monthly review gain since its previous rated month, and its value at the closing price.

    A decrease in the count is treated as a reset by the shop and yields zero growth.
    """
    rated = history.filter("historical_ratings IS NOT NULL")
    sku_window = Window.partitionBy("sku_id").orderBy("month")
    growth = F.col("ratings").cast("bigint") - F.lag("ratings").over(sku_window)
    return (
        closing_values(
            rated, "sku_id", month_start("created").alias("month"), "ratings", "price"
        )
        .select(
            "sku_id",
            year_month("month").alias("year_month"),
            "ratings",
            "price",
            year_month(F.lag("month").over(sku_window)).alias("previous_month"),
            F.when(growth < 0, 0).otherwise(growth).alias("new_reviews"),
        )
        .withColumn("revenue_gain", F.expr("new_reviews * price"))
    )


def lift_by_keyword(
    skus: DataFrame, history: DataFrame, discount_percent: int = 10
) -> DataFrame:
    """Compute lift per keyword: reviews gained during discounts relative to those expected at each SKU's baseline rate.

    An interval between two rated observations is promotional if the first was discounted. Intervals where the review
    count decreased are excluded, as are SKUs that don't have both promotional and regular intervals.
    """
    rated = with_usual_price(history, "ratings").filter("ratings IS NOT NULL")
    promo_filter = "FILTER (WHERE previous_reduced)"
    regular_filter = "FILTER (WHERE NOT previous_reduced)"
    sku_stats = (
        with_previous_values(
            rated.withColumn("reduced", is_reduced(discount_percent)),
            "reduced",
            "ratings",
            "created",
        )
        .filter("ratings >= previous_ratings")
        .selectExpr(
            *(
                "sku_id",
                "previous_reduced",
                "bigint(ratings) - previous_ratings AS gain",
            ),
            f"double(CAST(created - previous_created AS decimal(20, 6))) / {SECONDS_PER_DAY} AS days",
        )
        .groupBy("sku_id")
        .agg(
            F.expr(f"sum(days) {promo_filter} AS days"),
            F.expr(f"sum(gain) {promo_filter} AS gain"),
            F.expr(
                f"sum(gain) {regular_filter} / sum(days) {regular_filter} AS usual_pace"
            ),
        )
        .dropna()
    )
    return (
        sku_stats.join(
            skus.groupBy("sku_id").agg(F.min_by("keyword", "id").alias("keyword")),
            "sku_id",
        )
        .groupBy("keyword")
        .agg(
            F.expr("count(*) AS sku_count"),
            F.expr("sum(days) AS promoted_days"),
            F.expr("sum(gain) AS promoted_reviews"),
            F.expr("sum(usual_pace * days) AS expected_reviews"),
        )
        .withColumn("lift", F.try_divide("promoted_reviews", "expected_reviews"))
    )


def revenue_bridge(skus: DataFrame, history: DataFrame) -> DataFrame:
    """Decompose each keyword's monthly change in estimated revenue into four effects that sum to it exactly.

    Products seen in both months contribute a price effect at the previous review count and a review effect at the
    current price. All other products contribute to the entry or exit effect.
    """
    month_end_values = closing_values(
        history, "fk_sku_id", month_start("created").alias("month"), "price", "ratings"
    ).selectExpr(
        "fk_sku_id",
        "month",
        "bigint(price) AS price",
        "bigint(coalesce(ratings, 0)) AS reviews",
    )
    metric_exprs = {
        "previous_revenue": "if(is_own, NULL, reviews * price)",
        "total_revenue": "if(is_own, reviews * price, NULL)",
        "price_effect": "if(is_own, (price - old_price) * old_reviews, 0)",
        "review_effect": "if(is_own, (reviews - old_reviews) * price, 0)",
        "entry_effect": "if(is_own AND old_price IS NULL, reviews * price, 0)",
        # Subtract all of the previous month's revenue, then add it back for products that are still present.
        "exit_effect": "if(is_own, old_reviews * old_price, -reviews * price)",
    }
    return (
        month_end_values.withColumns(
            {
                f"old_{name}": previous_month_value(name, "fk_sku_id")
                for name in ("price", "reviews")
            }
        )
        .join(product_keywords(skus), "fk_sku_id")
        .selectExpr(
            "*",
            "stack(2, true, month, false, add_months(month, 1)) AS (is_own, reported)",
        )
        .groupBy("keyword", year_month("reported").alias("year_month"))
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in metric_exprs.items()))
        .dropna()
    )
