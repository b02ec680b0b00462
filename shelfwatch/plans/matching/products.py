"""Find duplicate and near-duplicate products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.names import words
from shelfwatch.operators.components import build_edges_by_key, with_connected_component
from shelfwatch.operators.groups import skew_safe_join, with_group_aggregates
from shelfwatch.operators.similarity import find_similar_pairs, build_similarity_edges
from shelfwatch.plans.catalog.current import current_prices
from shelfwatch.sources.scratch import materialize

# The image that the shop shows for any product without one of its own.
PLACEHOLDER_IMAGE = "/placeholder.png"


def group_relisted_products(skus: DataFrame) -> DataFrame:
    """Group product rows into connected components linked by a shared SKU, URL or image URL."""
    match_keys = (
        skus.unpivot("id", ["sku_id", "url", "img_url"], "kind", "value")
        .filter("value != ''")
        .filter(f"NOT (kind = 'img_url' AND endswith(value, '{PLACEHOLDER_IMAGE}'))")
    )
    grouped = with_connected_component(
        skus, build_edges_by_key(match_keys, ["kind", "value"]), "group_id"
    )
    aggs = {"group_size": F.count("*"), "first_created": F.min("created")}
    return with_group_aggregates(grouped, ["group_id"], ["id"], **aggs).select(
        "id", "sku_id", "group_id", *aggs
    )


def cluster_by_name(skus: DataFrame, prices: DataFrame) -> DataFrame:
    """Cluster products into connected components linked by names with a word Jaccard similarity of at least 0.8."""
    tokenized = skus.select("id", F.sort_array(words("product")).alias("words")).filter(
        "size(words) > 0"
    )
    with_min_id = materialize(
        with_group_aggregates(tokenized, ["words"], spread_by=["id"], first=F.min("id"))
    )
    edges = with_min_id.selectExpr("id AS a", "first AS b").union(
        build_similarity_edges(with_min_id.filter("id = first"))
    )
    clustered = with_connected_component(skus.select("id"), edges, "cluster_id").join(
        current_prices(prices), "id", "left"
    )
    aggs = {
        "cluster_size": F.count("*"),
        "min_price": F.min("price"),
        "max_price": F.max("price"),
    }
    return with_group_aggregates(clustered, ["cluster_id"], ["id"], **aggs).select(
        "id", "cluster_id", *aggs
    )


def find_near_duplicates(skus: DataFrame) -> DataFrame:
    """Return all pairs of distinct product names with a word Jaccard similarity of at least 0.8 (exact search)."""
    distinct_names = skus.groupBy("product").agg(F.min("id").alias("id"))
    names = materialize(
        distinct_names.withColumn("words", F.sort_array(words("product")))
    )
    pairs = materialize(find_similar_pairs(names))
    for side, other in (("a", "b"), ("b", "a")):
        pairs = skew_safe_join(
            pairs,
            names.selectExpr(f"id AS {side}", f"product AS name_{side}"),
            [side],
            [other],
        )
    return pairs.selectExpr(
        "least(name_a, name_b) AS product_a",
        "greatest(name_a, name_b) AS product_b",
        "similarity",
    )
