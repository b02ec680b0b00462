"""Summary metrics for a load or dry run, computed directly from the tables."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.times import time_literal
from shelfwatch.operators.groups import count_by, skew_safe_join, union_by_name
from shelfwatch.plans.catalog.changes import CURRENT_VALUE_COLUMNS

Tables = Mapping[str, DataFrame]

_SUMMED_COLUMN = {
    "sku_prices": "price",
    "sku_ratings": "ratings",
    "sku_history": "historical_price",
}


def load_summary(before: Tables, after: Tables, listings: DataFrame) -> DataFrame:
    """Return each table's row counts before and after the load, its insert and update counts, and a checksum."""
    # Tag rows with an integer table index, which is much faster to group by than the table name.
    table_index = {name: i for i, name in enumerate(after)}
    tables = listings.sparkSession.range(len(table_index), numPartitions=1).selectExpr(
        "int(id) AS number"
    )
    old_rows = [
        df.selectExpr(f"{table_index[name]} AS number", "1 AS old")
        for name, df in before.items()
    ]
    new_rows = [
        df.selectExpr(
            f"{table_index[name]} AS number",
            "1 AS new",
            f"{_SUMMED_COLUMN.get(name, 0)} AS value",
        )
        for name, df in after.items()
    ]
    stack_args = ", ".join(
        f"{table_index[name]}, {name}" for name in CURRENT_VALUE_COLUMNS
    )
    matched = (
        count_by(
            "sku_id",
            listed=listings,
            **{name: before[name] for name in CURRENT_VALUE_COLUMNS},
        )
        .filter("listed > 0")
        .selectExpr(
            f"stack({len(CURRENT_VALUE_COLUMNS)}, {stack_args}) AS (number, matched)"
        )
    )
    return (
        union_by_name([tables, *old_rows, *new_rows, matched])
        .groupBy(F.col("number").alias("table_name"))
        .agg(
            F.expr("count(old) AS rows_before"),
            F.expr("count(new) - count(old) AS rows_inserted"),
            F.expr("coalesce(sum(matched), 0) AS rows_updated"),
            F.expr("count(new) AS rows_after"),
            F.expr("coalesce(sum(value), 0) AS value_sum"),
        )
        .withColumn("table_name", F.get(F.lit(list(table_index)), "table_name"))
    )


def rows_per_product(tables: Tables) -> DataFrame:
    """Return each product with its brand and the number of price, rating and history rows that reference it."""
    counts = count_by(
        "fk_sku_id",
        price_rows=tables["sku_prices"],
        rating_rows=tables["sku_ratings"],
        history_rows=tables["sku_history"],
    ).withColumnRenamed("fk_sku_id", "id")
    brands = tables["brands"].withColumnRenamed("id", "fk_brand_id")
    return (
        skew_safe_join(tables["skus"], brands, ["fk_brand_id"], spread_by=["id"])
        .join(counts, "id", "left")
        .select(
            "sku_id",
            "brand",
            "keyword",
            "product",
            "created",
            "price_rows",
            "rating_rows",
            "history_rows",
        )
        .fillna(0)
    )


def rows_per_code(tables: Tables, load_time: datetime) -> DataFrame:
    """Count each SKU's product, price, rating and history rows, and its price rows updated at ``load_time``."""
    prices = tables["sku_prices"].withColumn(
        "updated_price_rows", F.col("updated") == time_literal(load_time)
    )
    return count_by(
        "sku_id",
        "updated_price_rows",
        sku_rows=tables["skus"],
        price_rows=prices,
        rating_rows=tables["sku_ratings"],
        history_rows=tables["sku_history"],
    )


def flag_existing_codes(
    listings: DataFrame, skus: DataFrame, prices: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return each listed SKU with its listing count and flags for the tables that already contain it."""
    return (
        count_by(
            "sku_id", listing_count=listings, skus=skus, prices=prices, ratings=ratings
        )
        .filter("listing_count > 0")
        .selectExpr(
            "sku_id",
            "listing_count",
            "skus > 0 AS in_skus",
            "prices > 0 AS in_prices",
            "ratings > 0 AS in_ratings",
        )
    )
