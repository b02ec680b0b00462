"""Price quartiles and like-for-like price indices per keyword."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.times import month_start, week_start, year_month
from shelfwatch.operators.groups import skew_safe_join
from shelfwatch.operators.medians import value_counts, with_ranks
from shelfwatch.plans.history.observations import (
    closing_values,
    previous_month_value,
    product_keywords,
    with_short_names,
)
from shelfwatch.sources.scratch import materialize


def price_quartiles(skus: DataFrame, history: DataFrame) -> DataFrame:
    """Return the history row count and price quartiles per keyword.

    Prices have low cardinality, so exact value counts shuffle fewer rows than feeding every row to a quantile sketch.
    """
    product_price_counts = materialize(
        value_counts(with_short_names(history), ["fk_sku_id"], "price")
    )
    keyword_price_counts = (
        skew_safe_join(
            product_price_counts,
            product_keywords(skus),
            ["fk_sku_id"],
            spread_by=["price"],
            how="inner",
        )
        .groupBy("keyword", "price")
        .agg(F.sum("weight").alias("weight"))
    )
    quartiles = (
        F.expr(
            f"min(if(100 * (rows_below + weight) >= {percentile} * group_rows, price, NULL)) AS p{percentile}"
        )
        for percentile in (25, 50, 75)
    )
    ranked = with_ranks(keyword_price_counts, ["keyword"], "price")
    return ranked.groupBy("keyword", F.expr("group_rows AS row_count")).agg(*quartiles)


def chained_monthly_index(skus: DataFrame, history: DataFrame) -> DataFrame:
    """Compute a chained Jevons index (base 100), linking months by the geometric mean of product price ratios."""
    cumulative_window = Window.partitionBy("keyword").orderBy("month")
    return (
        _closing_prices(history, month_start("created").alias("month"))
        .withColumn(
            "change", F.log(F.col("price") / previous_month_value("price", "fk_sku_id"))
        )
        .join(product_keywords(skus), "fk_sku_id")
        .groupBy("keyword", "month")
        .agg(
            F.expr("count(change) AS matched_products"),
            F.expr("coalesce(avg(change), 0) AS change"),
        )
        .select(
            "keyword",
            year_month("month").alias("year_month"),
            "matched_products",
            F.exp("change").alias("price_link"),
            (F.exp(F.sum("change").over(cumulative_window)) * 100).alias("price_index"),
        )
    )


def fit_weekly_fixed_effects(skus: DataFrame, history: DataFrame) -> DataFrame:
    """Compute a weekly index (base 100) from the least-squares fit of ln(price) = product effect + week effect.

    Spark eliminates the product effects and aggregates the reduced normal equations. These have one row per
    week regardless of the number of products, and are solved exactly, one keyword per task. A week that is
    not connected to the first week by a chain of shared products has no index.
    """

    def solve_week_effects(entries: pd.DataFrame) -> pd.DataFrame:
        """Solve one keyword's equations. Nested so it is pickled by value and executors don't need the package."""
        weeks = entries[entries.week == entries.other_week].sort_values("week")
        overlap = (
            entries.pivot(index="week", columns="other_week", values="shared")
            .fillna(0)
            .to_numpy()
        )
        connected = np.arange(len(weeks)) == 0
        while (reachable := overlap[connected].any(axis=0)).sum() > connected.sum():
            connected = reachable
        free_idx = np.flatnonzero(connected)[1:]
        normal_matrix = np.diag(weeks.products) - overlap
        effects = np.where(connected, 0.0, np.nan)
        effects[free_idx] = np.linalg.solve(
            normal_matrix[np.ix_(free_idx, free_idx)],
            weeks.deviation.to_numpy()[free_idx],
        )
        return weeks[["keyword", "week"]].assign(
            product_count=weeks.products, effect=effects
        )

    price_series = (
        _closing_prices(history, F.unix_date(week_start("created")).alias("week"))
        .groupBy("fk_sku_id")
        .agg(F.expr("collect_list(struct(week, ln(price) AS level)) AS series"))
        .join(product_keywords(skus), "fk_sku_id")
        .select("keyword", "series.week", "series.level")
    )
    return (
        _normal_equations(price_series)
        .groupBy("keyword")
        .applyInPandas(
            solve_week_effects,
            "keyword string, week int, product_count bigint, effect double",
        )
        .selectExpr(
            "keyword",
            "date_from_unix_date(week) AS week_start",
            "product_count",
            "100 * exp(effect) AS price_index",
        )
    )


def _normal_equations(price_series: DataFrame) -> DataFrame:
    """Aggregate per-product arrays of weeks and log prices into a week-by-week matrix per keyword.

    An entry's ``shared`` is the sum of 1 / (number of weeks) over the products priced in both of its weeks.
    On the diagonal, ``products`` is the week's product count and ``deviation`` is the sum of their log prices,
    demeaned per product. The number of weeks bounds the size of both a product's row and a keyword's matrix.
    """

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for keyword, products in batch.groupby("keyword"):
                week_counts = products.week.map(len).to_numpy()
                product_idx = np.repeat(np.arange(len(products)), week_counts)
                weeks, week_idx = np.unique(
                    np.concatenate(products.week.to_list()), return_inverse=True
                )
                log_prices = np.concatenate(products.level.to_list())
                deviations = (
                    log_prices
                    - (np.bincount(product_idx, log_prices) / week_counts)[product_idx]
                )
                incidence = np.zeros((len(products), len(weeks)))
                incidence[product_idx, week_idx] = 1
                overlap = (incidence.T / week_counts) @ incidence
                i, j = overlap.nonzero()
                entries = {
                    "keyword": keyword,
                    "week": weeks[i],
                    "other_week": weeks[j],
                    "shared": overlap[i, j],
                }
                weekly_sums = {
                    "products": np.bincount(week_idx),
                    "deviation": np.bincount(week_idx, deviations),
                }
                yield pd.DataFrame(
                    entries
                    | {name: sums[i] * (i == j) for name, sums in weekly_sums.items()}
                )

    entry_schema = "keyword string, week int, other_week int, shared double, products bigint, deviation double"
    return (
        price_series.mapInPandas(compute_partial_sums, entry_schema)
        .groupBy("keyword", "week", "other_week")
        .agg(*(F.sum(name).alias(name) for name in ("shared", "products", "deviation")))
    )


def _closing_prices(history: DataFrame, period: Column) -> DataFrame:
    return closing_values(
        history.where("historical_price > 0"), "fk_sku_id", period, "price"
    )
