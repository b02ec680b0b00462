"""Compute the inserts and updates for each catalog table from a batch of ingested listings.

The logic is independent of the storage backend. New rows have no id; the Parquet store or the database
assigns it. SKU codes and brand names are matched exactly, and duplicates resolve to the lowest id.
``is_hot_key`` flags SKUs with very many listings, if the caller has already counted them.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.times import time_literal
from shelfwatch.operators.groups import skew_safe_join, union_by_name

# Maps each current-value table to the listing columns it tracks.
CURRENT_VALUE_COLUMNS = {"sku_prices": ("price",), "sku_ratings": ("ratings", "stars")}

# A SKU's current values come from the listing that sorts last by these columns.
RECENCY_ORDER = ("created", "price", "ratings", "stars")

_PRODUCT_COLUMNS = (
    "brand",
    "keyword",
    "product",
    "url",
    "img_url",
    "base_size",
    "data_source",
)


def find_new_brands(listings: DataFrame, brands: DataFrame) -> DataFrame:
    """Return the brand names in ``listings`` that are missing from ``brands``."""
    brand_counts = (
        union_by_name([listings.select("brand"), brands])
        .groupBy("brand")
        .agg(F.count("id").alias("stored"))
    )
    return brand_counts.filter("stored = 0").select("brand")


def find_new_skus(
    listings: DataFrame,
    skus: DataFrame,
    brands: DataFrame,
    is_hot_key: Column | None = None,
) -> DataFrame:
    """Return one row per SKU missing from ``skus``, built from its earliest listing, with its brand foreign key."""
    earliest_listings = (
        skew_safe_join(
            listings,
            skus.select("sku_id").distinct(),
            ["sku_id"],
            ["listing_no"],
            "left_anti",
            is_hot_key,
        )
        .groupBy("sku_id")
        .agg(F.min(F.struct("created", *_PRODUCT_COLUMNS)).alias("earliest"))
        .select("sku_id", "earliest.*")
    )
    brand_ids = brands.groupBy("brand").agg(F.min("id").alias("fk_brand_id"))
    new_skus = skew_safe_join(
        earliest_listings, brand_ids, ["brand"], spread_by=["sku_id"]
    )
    return new_skus.withColumn(
        "fk_brand_id", _require_foreign_key("fk_brand_id", "brand")
    )


def aggregate_listed_codes(
    listings: DataFrame, skus: DataFrame, **current_tables: DataFrame
) -> DataFrame:
    """Build the per-SKU lookup for the price, rating and history steps in a single shuffle.

    Each SKU in ``listings`` gets its ``fk_sku_id``, its ``latest`` listing and, for each of ``current_tables``,
    a boolean column of the same name indicating whether the SKU exists in that table.
    """
    sources = [
        listings.select("sku_id", F.struct(*RECENCY_ORDER).alias("listing")),
        skus.select("sku_id", "id"),
        *(
            df.selectExpr("sku_id", f"true AS {name}")
            for name, df in current_tables.items()
        ),
    ]
    return (
        union_by_name(sources)
        .groupBy("sku_id")
        .agg(
            F.max("listing").alias("latest"),
            F.min("id").alias("fk_sku_id"),
            *(F.expr(f"count({name}) > 0 AS {name}") for name in current_tables),
        )
        .filter("latest IS NOT NULL")
        .withColumn("fk_sku_id", _require_foreign_key("fk_sku_id", "sku_id"))
    )


def build_current_updates(
    table_name: str, existing: DataFrame, sku_lookup: DataFrame, load_time: datetime
) -> DataFrame:
    """Return updated versions of the ``existing`` price or rating rows for the SKUs in the batch.

    Every matched row gets the load time and the values of its SKU's latest listing, even if they are null or older.
    """
    assignments = {
        col_name: F.col(f"latest.{col_name}")
        for col_name in CURRENT_VALUE_COLUMNS[table_name]
    }
    if "stars" in assignments:
        assignments["stars"] = stars_if_rated("latest.ratings", "latest.stars")
    assignments["updated"] = time_literal(load_time)
    matched = skew_safe_join(
        existing,
        sku_lookup.select("sku_id", "latest"),
        ["sku_id"],
        spread_by=["id"],
        how="inner",
    )
    return matched.withColumns(assignments).select(*existing.columns)


def build_current_inserts(
    table_name: str,
    listings: DataFrame,
    sku_lookup: DataFrame,
    is_hot_key: Column | None = None,
) -> DataFrame:
    """Build inserts for SKUs missing from the price or rating table, deduplicated by SKU, values and timestamp."""
    missing_skus = sku_lookup.filter(f"NOT {table_name}").select("sku_id", "fk_sku_id")
    inserts = (
        skew_safe_join(
            listings, missing_skus, ["sku_id"], ["listing_no"], "inner", is_hot_key
        )
        .select("sku_id", *CURRENT_VALUE_COLUMNS[table_name], "created", "fk_sku_id")
        .distinct()
        .withColumn("updated", F.col("created"))
    )
    return (
        inserts.withColumn("stars", stars_if_rated("ratings", "stars"))
        if "stars" in inserts.columns
        else inserts
    )


def history_rows(
    listings: DataFrame, sku_lookup: DataFrame, is_hot_key: Column | None = None
) -> DataFrame:
    """Build one history row per listing, including duplicates and retaining ``listing_no``."""
    return skew_safe_join(
        listings,
        sku_lookup.select("sku_id", "fk_sku_id"),
        ["sku_id"],
        ["listing_no"],
        hot=is_hot_key,
    ).selectExpr(
        "listing_no",
        "sku_id",
        "fk_sku_id",
        "price AS historical_price",
        "ratings AS historical_ratings",
        "stars AS historical_stars",
        "created",
    )


def stars_if_rated(ratings_col: str, stars_col: str) -> Column:
    """Return the stars for a current rating, or null if the review count is null."""
    return F.expr(f"if({ratings_col} IS NULL, NULL, {stars_col})")


def _require_foreign_key(foreign_key: str, natural_key: str) -> Column:
    """Fail the job on a null foreign key rather than drop the row or write an orphan."""
    return F.expr(
        f"coalesce({foreign_key}, raise_error('No {foreign_key} found for {natural_key} ' || {natural_key}))"
    )
