"""Summary statistics for typed listings by keyword, brand and month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.sources.scratch import materialize


def cube(listings: DataFrame) -> DataFrame:
    """Aggregate counts and prices for every combination of keyword, brand and month; null marks a subtotal.

    Listings are pre-aggregated per SKU, so the eight grouping sets expand those rows instead of the full input.
    """
    dimensions = ("keyword", "brand", "year_month")
    return (
        listings.groupBy(*dimensions, "sku_id")
        .agg(
            F.count("*").alias("listings"),
            F.count("ratings").alias("rated"),
            F.min("price").alias("lowest"),
            F.max("price").alias("highest"),
            F.expr("sum(double(price)) AS price_sum"),
        )
        .cube(*dimensions)
        .agg(
            F.sum("listings").alias("listing_count"),
            F.sum("rated").alias("rated_count"),
            F.count_distinct("sku_id").alias("sku_count"),
            F.min("lowest").alias("min_price"),
            F.max("highest").alias("max_price"),
            F.expr("sum(price_sum) / sum(listings) AS mean_price"),
        )
    )


def compute_keyword_overlaps(listings: DataFrame) -> DataFrame:
    """Compute SKU counts, the shared SKU count and the Jaccard index for each keyword pair with a SKU in common.

    SKUs are grouped by their set of keywords, so pairs are generated once per distinct set rather than once
    per SKU, and every generated pair appears in the result.
    """
    keyword_sets = materialize(
        listings.groupBy("sku_id")
        .agg(F.expr("sort_array(collect_set(keyword)) AS keywords"))
        .groupBy("keywords")
        .agg(F.count("*").alias("codes"))
    )
    sku_counts = (
        keyword_sets.selectExpr("explode(keywords) AS keyword", "codes")
        .groupBy("keyword")
        .sum("codes")
    )
    return (
        keyword_sets.selectExpr("*", "posexplode(keywords) AS (place, keyword_a)")
        .selectExpr(
            "keyword_a", "codes", "slice(keywords, place + 2, size(keywords)) AS later"
        )
        .filter("size(later) > 0")
        # Repartition by the first keyword to avoid skew when exploding the pairs of a SKU listed under every keyword.
        .repartition("keyword_a")
        .selectExpr("keyword_a", "explode(later) AS keyword_b", "codes")
        .groupBy("keyword_a", "keyword_b")
        .agg(F.sum("codes").alias("shared_skus"))
        .join(sku_counts.toDF("keyword_a", "skus_a"), "keyword_a")
        .join(sku_counts.toDF("keyword_b", "skus_b"), "keyword_b")
        .selectExpr(
            *("keyword_a", "keyword_b", "skus_a", "skus_b", "shared_skus"),
            "shared_skus / (skus_a + skus_b - shared_skus) AS jaccard",
        )
    )
