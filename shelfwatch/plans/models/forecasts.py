"""Forecasts fitted on the history before a cutoff and backtested against the actuals after it."""

from datetime import date, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.times import days_between, month_start, time_literal
from shelfwatch.plans.history.observations import observations, with_previous_values
from shelfwatch.sources.scratch import materialize

MIN_OBSERVATIONS = 3

# Aggregates per SKU and month. Changes to under half or over double the price are parsing errors, not promotions.
_MONTHLY_COUNT_EXPRS = {
    "observations": "count(*)",
    "cuts": "count_if(10L * price <= 9L * previous_price)",
    "markdowns": "count_if(price / previous_price BETWEEN 0.5 AND 0.9)",
    "recoveries": "count_if(previous_price / price BETWEEN 0.5 AND 0.9)",
    "small_steps": "count_if(price != previous_price AND price / previous_price BETWEEN 0.9 AND 1.1)",
    "log_prices": "sum(ln(price))",
}

# Features for a SKU as of the start of a month, derived from those aggregates summed over its earlier months.
_PRICE_CUT_FEATURES = {
    "cut_rate": "ln((past_cuts + 0.5) / (past_months + 1))",
    "offer_rate": "ln((past_markdowns + past_recoveries + 0.5) / (past_months + 1))",
    "repricing_rate": "ln((past_small_steps + 0.5) / (past_months + 1))",
    "scrape_rate": "ln(past_observations / past_months)",
    "price_level": "tanh(5 * (ln(opening_price) - past_log_prices / past_observations))",
    "whole_euros": "double(opening_price % 100 = 0)",
}


def compute_review_forecasts(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Forecast each SKU's review count at its latest observation, using the observations before ``cutoff``.

    The last known count is extrapolated linearly at the SKU's daily growth rate. Intervals in which the count fell
    are counter resets by the shop, so both their change and their duration are excluded from the rate.
    """
    rated = observations(history).filter("ratings IS NOT NULL")
    deltas = with_previous_values(rated, "ratings", "created").withColumns(
        {
            "known": F.col("created") < time_literal(cutoff),
            "gain": F.expr("bigint(ratings) - previous_ratings"),
            "days": days_between(F.col("previous_created"), F.col("created")),
        }
    )
    growth_filter = "FILTER (WHERE known AND gain >= 0)"
    sku_stats = deltas.groupBy("sku_id").agg(
        F.expr(
            f"count_if(known) >= {MIN_OBSERVATIONS} AND count_if(NOT known) > 0 AS testable"
        ),
        F.expr("max_by(ratings, created) FILTER (WHERE known) AS last_known"),
        F.expr("max(created) FILTER (WHERE known) AS known_until"),
        F.expr(
            f"coalesce(try_divide(sum(gain) {growth_filter}, sum(days) {growth_filter}), 0) AS daily_rate"
        ),
        F.expr("max(created) AS target_time"),
        F.expr("max_by(ratings, created) AS actual"),
    )
    forecast = F.col("last_known") + F.col("daily_rate") * days_between(
        F.col("known_until"), F.col("target_time")
    )
    return sku_stats.filter("testable").select(
        "sku_id",
        "last_known",
        "target_time",
        "actual",
        F.greatest(forecast, F.lit(0.0)).alias("forecast"),
    )


def predict_price_cut_probabilities(history: DataFrame, month: date) -> DataFrame:
    """Return the predicted probability of a price cut of 10% or more, and the outcome, for each SKU seen in ``month``.

    A logistic regression is trained with one example per SKU and earlier month. Features are computed as of the
    start of that month, and the label is whether a cut followed.
    """
    first_day = F.lit(date(month.year, month.month, 1))
    examples = materialize(
        _build_monthly_features(history.filter(month_start("created") <= first_day))
    )
    training = examples.filter(F.col("month") < first_day)
    holdout = examples.filter(F.col("month") == first_day)

    num_examples, num_cuts = training.selectExpr(
        "count(*)", "count_if(had_cut)"
    ).first()
    if num_cuts in (0, num_examples):
        # Fall back to a smoothed base rate when the training set is empty or has only one class.
        return holdout.select(
            "sku_id",
            "had_cut",
            F.lit((num_cuts + 1) / (num_examples + 2)).alias("cut_probability"),
        )

    assembler = VectorAssembler(
        inputCols=list(_PRICE_CUT_FEATURES), outputCol="features"
    )
    labelled = assembler.transform(training).withColumn(
        "label", F.expr("double(had_cut)")
    )
    model = LogisticRegression(regParam=0.01).fit(labelled)
    probability = vector_to_array(F.col("probability"))[1].alias("cut_probability")
    return model.transform(assembler.transform(holdout)).select(
        "sku_id", "had_cut", probability
    )


def _build_monthly_features(history: DataFrame) -> DataFrame:
    """Build features and the ``had_cut`` label per SKU and month with enough history. Features use only past months."""
    price_changes = with_previous_values(
        observations(history).filter("price > 0"), "price"
    )
    monthly = price_changes.groupBy(
        "sku_id", month_start("created").alias("month")
    ).agg(
        F.expr("max_by(price, created) AS closing_price"),
        *(F.expr(f"{expr} AS {name}") for name, expr in _MONTHLY_COUNT_EXPRS.items()),
    )
    past_window = (
        Window.partitionBy("sku_id")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    past_aggs = {f"past_{name}": F.sum(name) for name in _MONTHLY_COUNT_EXPRS}
    past_aggs |= {"past_months": F.count("*"), "opening_price": F.last("closing_price")}
    return (
        monthly.withColumns(
            {name: agg.over(past_window) for name, agg in past_aggs.items()}
        )
        .filter(f"past_observations >= {MIN_OBSERVATIONS}")
        .selectExpr(
            "sku_id",
            "month",
            "cuts > 0 AS had_cut",
            *(f"{expr} AS {name}" for name, expr in _PRICE_CUT_FEATURES.items()),
        )
    )
