"""Uniqueness and referential integrity checks for the stored tables, which don't enforce key constraints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.groups import skew_safe_join, union_by_name


def find_duplicate_keys(
    brands: DataFrame, skus: DataFrame, prices: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Find brand names and SKUs that occur more than once in a table."""
    key_dfs = [
        brands.selectExpr("'brands' AS table_name", "brand AS key_value", "id"),
        skus.selectExpr("'skus' AS table_name", "sku_id AS key_value", "id"),
        prices.selectExpr("'sku_prices' AS table_name", "sku_id AS key_value", "id"),
        ratings.selectExpr("'sku_ratings' AS table_name", "sku_id AS key_value", "id"),
    ]
    return (
        union_by_name(key_dfs)
        .groupBy("table_name", "key_value")
        .agg(
            F.count("*").alias("row_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
        .filter("row_count > 1")
    )


def find_orphaned_rows(
    brands: DataFrame,
    skus: DataFrame,
    prices: DataFrame,
    ratings: DataFrame,
    history: DataFrame,
) -> DataFrame:
    """Find rows whose foreign key, returned as ``missing_id``, references a nonexistent brand or product."""
    child_tables = {
        "sku_prices": prices,
        "sku_ratings": ratings,
        "sku_history": history,
    }
    sku_refs = union_by_name(
        _select_foreign_keys(name, df, "fk_sku_id") for name, df in child_tables.items()
    )
    return _find_unmatched_keys(
        _select_foreign_keys("skus", skus, "fk_brand_id"), brands
    ).union(_find_unmatched_keys(sku_refs, skus))


def _select_foreign_keys(table_name: str, df: DataFrame, foreign_key: str) -> DataFrame:
    return df.selectExpr(
        f"'{table_name}' AS table_name", "id", "sku_id", f"{foreign_key} AS missing_id"
    )


def _find_unmatched_keys(child_df: DataFrame, parent_df: DataFrame) -> DataFrame:
    parent_ids = parent_df.selectExpr("id AS missing_id")
    return skew_safe_join(
        child_df, parent_ids, ["missing_id"], spread_by=["id"], how="left_anti"
    ).select(*child_df.columns)
