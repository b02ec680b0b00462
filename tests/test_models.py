"""Tests that the models beat simple baselines on held-out data without data leakage."""

import math
import random
from datetime import timedelta
from statistics import mean, median

from pyspark.sql import functions as F

from shelfwatch.defaults import FORECAST_CUTOFF
from shelfwatch.plans.models import forecasts, products, queries
from shelfwatch.sources.store import Store
from shelfwatch.specs import load_spec_sql
from tests.brute_force import group_by
from tests.compare import assert_same_rows, sql_rows
from tests.made_up import make_df

BEFORE_CUTOFF = f"created < '{FORECAST_CUTOFF}'"


def test_keyword_model_is_accurate_without_leakage(spark, sample_dir):
    predictions = queries.predict_keyword(spark, sample_dir).collect()
    assert_same_rows(
        [row[:3] for row in predictions],
        sql_rows(sample_dir, "SELECT id, keyword, id % 5 = 0 FROM skus"),
    )
    assert (
        mean(row.keyword == row.predicted_keyword for row in predictions if row.is_test)
        >= 0.8
    )

    masked_skus = (
        Store(spark, sample_dir)
        .read("skus")
        .withColumn("keyword", F.expr("if(id % 5 = 0, 'secret', keyword)"))
    )
    masked_predictions = products.predict_keywords(masked_skus).select(
        "id", "predicted_keyword"
    )
    assert_same_rows(
        masked_predictions, [(row.id, row.predicted_keyword) for row in predictions]
    )


def test_fair_price_model_beats_keyword_median_without_leakage(spark, sample_dir):
    predictions = queries.predict_fair_price(spark, sample_dir).collect()
    keywords = dict(sql_rows(sample_dir, "SELECT id, keyword FROM skus"))
    train_by_keyword = group_by(
        (row for row in predictions if not row.is_test), lambda row: keywords[row.id]
    )
    median_prices = {
        keyword: median(row.price for row in rows)
        for keyword, rows in train_by_keyword.items()
    }
    held_out = [row for row in predictions if row.is_test]
    baseline_error = median(
        abs(math.log(median_prices[keywords[row.id]] / row.price)) for row in held_out
    )
    assert (
        median(abs(math.log(row.predicted_price / row.price)) for row in held_out)
        <= 0.6 * baseline_error
    )

    skus, prices = Store(spark, sample_dir).read_all("skus", "sku_prices")
    masked_price = F.expr("if(fk_sku_id % 5 = 0, int(sign(price)), price)")
    masked_predictions = products.predict_prices(
        skus, prices.withColumn("price", masked_price)
    )
    assert_same_rows(
        masked_predictions.select("id", "predicted_price"),
        [(row.id, row.predicted_price) for row in predictions],
    )


def test_keyword_model_handles_thousands_of_classes(spark):
    product_expr = "'kind' || id DIV 5 || ' bio extra fin variety' || id % 7 AS product"
    skus = spark.range(15_000).selectExpr(
        "id", "string(id DIV 5) AS keyword", product_expr, "'1 kg' AS base_size"
    )
    assert (
        products.predict_keywords(skus).filter("predicted_keyword <=> keyword").count()
        == 15_000
    )


def test_price_model_learns_rare_premium_brand_among_thousands_of_features(spark):
    df = spark.range(6_000).selectExpr(
        *(
            "id",
            "id AS fk_sku_id",
            "'thé' AS keyword",
            "'1 kg' AS base_size",
            "0 AS updated",
        ),
        "'thé a' || id % 701 || ' b' || id % 809 AS product",
        "if(id < 5, -1, id % 601) AS fk_brand_id",
        "if(id < 5, 400, 100) AS price",
    )
    predictions = (
        products.predict_prices(df.drop("price"), df)
        .filter("id IN (0, 3000)")
        .orderBy("id")
        .collect()
    )
    assert all(row.is_test for row in predictions)
    assert (
        250 < predictions[0].predicted_price < 400
        and 95 < predictions[1].predicted_price < 105
    )


def test_product_models_handle_edge_cases(spark, awkward_dir):
    keywords = queries.predict_keyword(spark, awkward_dir).collect()
    assert {row.predicted_keyword for row in keywords} <= {
        row.keyword for row in keywords if not row.is_test
    }
    prices = queries.predict_fair_price(spark, awkward_dir).collect()
    expected_sql = f"SELECT id, price, id % 5 = 0 FROM ({load_spec_sql('current_products')}) WHERE price > 0"
    assert_same_rows([row[:3] for row in prices], sql_rows(awkward_dir, expected_sql))
    assert all(0 < row.predicted_price < math.inf for row in prices)


def test_product_models_handle_one_or_zero_training_rows(spark):
    skus = make_df(
        spark,
        "skus",
        {"id": 1, "product": ""},
        {"id": 5, "keyword": "vin", "product": "Rouge"},
    )
    prices = make_df(
        spark, "sku_prices", {"fk_sku_id": 1, "price": 250}, {"fk_sku_id": 5}
    )
    assert_same_rows(
        products.predict_keywords(skus).select("predicted_keyword"), [("thé",)] * 2
    )
    assert_same_rows(
        products.predict_prices(skus, prices).select("predicted_price"), [(250.0,)] * 2
    )
    assert products.predict_keywords(skus.filter("id = 5")).collect() == [
        (5, "vin", True, None)
    ]
    assert products.predict_prices(skus.filter("id = 5"), prices).collect() == [
        (5, 100, True, None)
    ]


def test_review_forecasts_cover_eligible_skus(spark, data_dir):
    expected_sql = f"""
        SELECT sku_id, arg_max(ratings, created) FILTER ({BEFORE_CUTOFF}), max(created), arg_max(ratings, created)
        FROM ({load_spec_sql("observations")}) WHERE ratings IS NOT NULL GROUP BY 1
        HAVING count_if({BEFORE_CUTOFF}) >= 3 AND count_if(NOT {BEFORE_CUTOFF}) >= 1"""
    predictions = queries.forecast_review_counts(spark, data_dir).collect()
    assert_same_rows([row[:4] for row in predictions], sql_rows(data_dir, expected_sql))
    assert all(0 <= row.forecast < math.inf for row in predictions)


def test_review_forecasts_beat_naive_baseline_without_leakage(spark, sample_dir):
    predictions = queries.forecast_review_counts(spark, sample_dir).collect()
    baseline_error = median(abs(row.last_known - row.actual) for row in predictions)
    assert (
        median(abs(row.forecast - row.actual) for row in predictions)
        <= 0.4 * baseline_error
    )

    masked_ratings = F.expr(f"historical_ratings * int({BEFORE_CUTOFF})")
    history = (
        Store(spark, sample_dir)
        .read("sku_history")
        .withColumn("historical_ratings", masked_ratings)
    )
    masked_predictions = forecasts.compute_review_forecasts(
        history, FORECAST_CUTOFF
    ).select("sku_id", "forecast")
    assert_same_rows(
        masked_predictions, [(row.sku_id, row.forecast) for row in predictions]
    )


def test_price_cut_predictions_cover_eligible_skus(spark, data_dir):
    expected_sql = f"""
        SELECT sku_id, bool_or(is_cut AND NOT {BEFORE_CUTOFF}) FROM (
            SELECT *, 10.0 * price <= 9.0 * lag(price) OVER (PARTITION BY sku_id ORDER BY created) AS is_cut
            FROM ({load_spec_sql("observations")}) WHERE price > 0 AND created < '2025-04-01'
        ) GROUP BY 1 HAVING count_if({BEFORE_CUTOFF}) >= 3 AND count_if(NOT {BEFORE_CUTOFF}) >= 1"""
    predictions = queries.predict_price_cut(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in predictions], sql_rows(data_dir, expected_sql))
    assert all(0 <= row.cut_probability <= 1 for row in predictions)


def test_price_cut_model_meets_auc_threshold_without_leakage(spark, sample_dir):
    predictions = queries.predict_price_cut(spark, sample_dir).collect()
    pos_scores, neg_scores = (
        [row.cut_probability for row in predictions if row.had_cut == label]
        for label in (True, False)
    )
    assert (
        mean((pos > neg) + (pos == neg) / 2 for pos in pos_scores for neg in neg_scores)
        >= 0.7
    )

    masked_price = F.expr(
        f"if({BEFORE_CUTOFF}, historical_price, int(sign(historical_price)))"
    )
    history = (
        Store(spark, sample_dir)
        .read("sku_history")
        .withColumn("historical_price", masked_price)
    )
    masked_predictions = forecasts.predict_price_cut_probabilities(
        history, FORECAST_CUTOFF
    ).select("sku_id", "cut_probability")
    assert_same_rows(
        masked_predictions, [(row.sku_id, row.cut_probability) for row in predictions]
    )


def test_price_cut_probability_defaults_to_half_without_prior_month(spark):
    history = make_df(
        spark,
        "sku_history",
        *({"created": FORECAST_CUTOFF - timedelta(days=n)} for n in range(4)),
    )
    assert forecasts.predict_price_cut_probabilities(
        history, FORECAST_CUTOFF
    ).collect() == [("A", False, 0.5)]
