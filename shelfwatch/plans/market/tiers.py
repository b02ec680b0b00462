"""Cluster each keyword's products into budget, mid-range and premium price tiers using k-medians."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.groups import skew_safe_join
from shelfwatch.operators.medians import value_counts, with_ranks
from shelfwatch.plans.catalog.current import current_prices
from shelfwatch.sources.scratch import materialize

MAX_ITERATIONS = 20
MAX_PRICES_PER_TASK = 200_000

# Centres are initialised at the 1/6, 3/6 and 5/6 quantiles of each keyword's prices.
_INITIAL_CENTRE_SEXTILES = (1, 3, 5)


def compute_price_tiers(skus: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the ``centre``, product count and price range per keyword and non-empty ``tier``.

    Each iteration assigns products to the nearest centre (the lower tier on ties), then updates each centre to
    the lower median of its products' prices. Fitting stops on convergence or after ``MAX_ITERATIONS``.

    Fitting only needs the product count at each price. A keyword with at most ``MAX_PRICES_PER_TASK`` distinct
    prices is fitted in a single task; for larger keywords, each iteration runs as a Spark job.
    """
    counts = materialize(
        value_counts(skus.join(current_prices(prices), "id"), ["keyword"], "price")
    )
    large_keywords = (
        counts.groupBy("keyword")
        .count()
        .where(F.col("count") > MAX_PRICES_PER_TASK)
        .select("keyword")
    )
    if large_keywords.isEmpty():
        centres = _fit_centres_in_pandas(counts)
    else:
        small_groups, large_groups = (
            skew_safe_join(counts, large_keywords, ["keyword"], ["price"], how)
            for how in ("left_anti", "left_semi")
        )
        centres = _fit_centres_in_pandas(small_groups).union(
            _fit_centres_distributed(materialize(large_groups))
        )
    return (
        _assign_tiers(counts, centres)
        .groupBy("keyword", "tier", F.expr("centres[tier - 1] AS centre"))
        .agg(
            F.sum("weight").alias("product_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )


def _assign_tiers(counts: DataFrame, centres: DataFrame) -> DataFrame:
    return (
        skew_safe_join(counts, centres, ["keyword"], spread_by=["price"])
        .withColumn(
            "distances",
            F.expr("transform(centres, centre -> abs(bigint(price) - centre))"),
        )
        .withColumn(
            "tier", F.expr("int(array_position(distances, array_min(distances)))")
        )
    )


def _fit_centres_in_pandas(counts: DataFrame) -> DataFrame:
    def fit_centres(pdf: pd.DataFrame) -> pd.DataFrame:
        """Fit one keyword's centres. Nested so it is pickled by value and executors don't need the package."""
        pdf = pdf.sort_values("price")
        prices = pdf.price.to_numpy("int64")
        product_counts = pdf.weight.to_numpy()

        def get_weighted_sextile(sextile: int, weights: np.ndarray) -> int:
            return prices[
                np.searchsorted(6 * weights.cumsum(), sextile * weights.sum())
            ]

        centres = [
            get_weighted_sextile(sextile, product_counts)
            for sextile in _INITIAL_CENTRE_SEXTILES
        ]
        for _ in range(MAX_ITERATIONS):
            assignments = np.abs(prices[:, None] - centres).argmin(axis=1)
            tier_weights = [
                product_counts * (assignments == tier) for tier in range(len(centres))
            ]
            new_centres = [
                get_weighted_sextile(3, weights) if weights.any() else centre
                for weights, centre in zip(tier_weights, centres, strict=True)
            ]
            if new_centres == centres:
                break
            centres = new_centres
        return pd.DataFrame({"keyword": pdf.keyword.iloc[0], "centres": [centres]})

    return counts.groupBy("keyword").applyInPandas(
        fit_centres, "keyword string, centres array<int>"
    )


def _fit_centres_distributed(counts: DataFrame) -> DataFrame:
    def build_sextile_sql(sextile: int, condition: str = "true") -> str:
        return f"min(if({condition} AND 6 * (rows_below + weight) >= {sextile} * group_rows, price, NULL))"

    initial_centres_sql = ", ".join(
        build_sextile_sql(sextile) for sextile in _INITIAL_CENTRE_SEXTILES
    )
    new_centres_sql = ", ".join(
        f"coalesce({build_sextile_sql(3, f'tier = {n + 1}')}, centres[{n}])"
        for n in range(len(_INITIAL_CENTRE_SEXTILES))
    )
    centres = materialize(
        with_ranks(counts, ["keyword"], "price")
        .groupBy("keyword")
        .agg(F.expr(f"array({initial_centres_sql}) AS centres"))
    )
    for _ in range(MAX_ITERATIONS):
        ranked = with_ranks(
            _assign_tiers(counts, centres), ["keyword", "tier"], "price"
        )
        centre_updates = materialize(
            ranked.groupBy("keyword", "centres").agg(
                F.expr(f"array({new_centres_sql}) AS moved")
            )
        )
        if centre_updates.where("moved != centres").isEmpty():
            break
        centres = centre_updates.selectExpr("keyword", "moved AS centres")
    return centres
