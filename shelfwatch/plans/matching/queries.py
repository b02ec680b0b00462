"""Entry points that run the matching jobs on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.plans.matching import brands, products
from shelfwatch.plans.matching.substitutes import find_substitutes
from shelfwatch.sources.store import Store


def brand_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map brand rows that differ only in case, accents, spacing or punctuation to one canonical brand."""
    return brands.group_spelling_variants(
        *Store(spark, data_dir).read_all("brands", "skus")
    )


def infer_product_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each product's brand from its name, to fill in unknown brands and flag incorrect ones."""
    return brands.infer_brands_from_names(
        *Store(spark, data_dir).read_all("brands", "skus")
    )


def relisted_sku_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group relistings of the same product, to track its history across SKUs."""
    return products.group_relisted_products(Store(spark, data_dir).read("skus"))


def product_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products with near-duplicate names and report each cluster's price range."""
    return products.cluster_by_name(
        *Store(spark, data_dir).read_all("skus", "sku_prices")
    )


def near_duplicate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate product names, which exact-name price bands treat as separate products."""
    return products.find_near_duplicates(Store(spark, data_dir).read("skus"))


def suggest_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest available substitutes for each stale product, based on name, size, price and rating."""
    return find_substitutes(
        *Store(spark, data_dir).read_all(
            "skus", "sku_prices", "sku_ratings", "sku_history"
        )
    )
