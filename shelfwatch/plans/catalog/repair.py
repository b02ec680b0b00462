"""Catalog repairs: deduplicate products by SKU and rebuild current values from the history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.times import time_literal
from shelfwatch.operators.groups import (
    count_by,
    latest,
    skew_safe_join,
    with_group_aggregates,
)
from shelfwatch.operators.ids import get_max_id, with_surrogate_ids
from shelfwatch.plans.catalog.changes import CURRENT_VALUE_COLUMNS, stars_if_rated
from shelfwatch.plans.history.observations import with_short_names
from shelfwatch.sources.scratch import materialize
from shelfwatch.sources.store import Store, Table

_CHILD_TABLES = {
    "sku_prices": "prices_moved",
    "sku_ratings": "ratings_moved",
    "sku_history": "history_moved",
}


def merge_duplicate_products(store: Store, write_id: str) -> DataFrame:
    """Deduplicate products to the lowest id per SKU, remap child foreign keys to it, and return the merges.

    The merge log is written first and the product table last, so every foreign key stays valid
    at each step. An interrupted run can be resumed by retrying with the same ``write_id``.
    """
    merge_log = store.table("merged_skus")
    merge_log.append(_plan_merges(store), write_id)
    merges = merge_log.written_by(write_id)
    if merges.isEmpty():
        return merges

    id_mapping = merges.selectExpr("removed_id AS fk_sku_id", "kept_id")
    for name in _CHILD_TABLES:
        rows = skew_safe_join(
            store.read(name), id_mapping, ["fk_sku_id"], spread_by=["id"]
        )
        store.table(name).replace(
            rows.withColumn("fk_sku_id", F.coalesce("kept_id", "fk_sku_id")), write_id
        )
    deduplicated = store.read("skus").join(
        merges.selectExpr("removed_id AS id"), "id", "left_anti"
    )
    store.table("skus").replace(deduplicated, write_id)
    return merges


def repair_current_values(
    store: Store, repair_time: datetime, write_id: str
) -> DataFrame:
    """Rebuild one price row and one rating row per SKU from its latest history row, and return the outcomes.

    The most recently updated row is retained with its id. Outcomes are ``inserted``, ``corrected`` or ``kept``.
    The repair is idempotent, and an interrupted run can be resumed by retrying with the same ``write_id``.
    """
    history = with_short_names(store.read("sku_history"))
    latest_history = latest(
        history, ["sku_id"], "created", "id", "fk_sku_id", "price", "ratings", "stars"
    )
    latest_history = materialize(
        latest_history.withColumn("stars", stars_if_rated("ratings", "stars"))
    )
    prices, ratings = (
        _repair_table(store.table(name), latest_history, repair_time, write_id)
        for name in CURRENT_VALUE_COLUMNS
    )
    prices = prices.selectExpr(
        "sku_id", "price", "outcome AS price_outcome", "removed AS prices_removed"
    )
    ratings = ratings.selectExpr(
        "sku_id", "ratings", "stars", "outcome AS rating_outcome", "removed"
    )
    return prices.join(ratings, "sku_id", "full").selectExpr(
        *("sku_id", "price", "ratings", "stars", "price_outcome", "rating_outcome"),
        "coalesce(prices_removed, 0) + coalesce(removed, 0) AS rows_removed",
    )


def _repair_table(
    table: Table, latest_history: DataFrame, repair_time: datetime, write_id: str
) -> DataFrame:
    """Rewrite the price or rating table, and return its rows with their ``outcome`` and ``removed`` duplicate count."""
    existing = table.read(before=write_id)
    value_cols = CURRENT_VALUE_COLUMNS[table.name]
    deduplicated = existing.groupBy("sku_id").agg(
        F.max(F.struct("updated", "id", "created", "fk_sku_id", *value_cols)).alias(
            "old"
        ),
        F.expr("count(*) - 1 AS removed"),
    )
    unchanged = " AND ".join(f"old.{name} <=> new.{name}" for name in value_cols)
    outcome = f"CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL OR {unchanged} THEN 'kept' ELSE 'corrected' END"
    is_kept = F.col("outcome") == "kept"
    repaired = materialize(
        deduplicated.join(
            latest_history.select("sku_id", F.struct("*").alias("new")),
            "sku_id",
            "full",
        )
        .withColumn("outcome", F.expr(outcome))
        .select(
            *("old.id", "sku_id", "outcome", "removed"),
            *(
                F.when(is_kept, F.col(f"old.{name}"))
                .otherwise(F.col(f"new.{name}"))
                .alias(name)
                for name in value_cols
            ),
            *(
                F.coalesce(f"old.{name}", f"new.{name}").alias(name)
                for name in ("created", "fk_sku_id")
            ),
            F.when(is_kept, F.col("old.updated"))
            .otherwise(time_literal(repair_time))
            .alias("updated"),
        )
    )
    inserted = with_surrogate_ids(
        repaired.filter("id IS NULL").drop("id"), ["sku_id"], above=get_max_id(existing)
    )
    table.replace(repaired.filter("id IS NOT NULL").unionByName(inserted), write_id)
    return repaired


def _plan_merges(store: Store) -> DataFrame:
    duplicates = (
        with_group_aggregates(
            store.read("skus"), ["sku_id"], spread_by=["id"], kept_id=F.min("id")
        )
        .filter("id != kept_id")
        .selectExpr("id AS removed_id", "sku_id", "kept_id")
    )
    child_counts = count_by(
        "fk_sku_id",
        **{count_col: store.read(name) for name, count_col in _CHILD_TABLES.items()},
    )
    return duplicates.join(
        child_counts.withColumnRenamed("fk_sku_id", "removed_id"), "removed_id", "left"
    ).fillna(0)
