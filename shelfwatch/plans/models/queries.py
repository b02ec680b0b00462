"""Entry points that train and apply the models on a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.defaults import FORECAST_CUTOFF
from shelfwatch.plans.models import forecasts, products
from shelfwatch.sources.store import Store


def predict_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its name and size, to validate its stored keyword."""
    return products.predict_keywords(Store(spark, data_dir).read("skus"))


def predict_fair_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's typical price from its type, brand and size, to find over- and underpriced products."""
    return products.predict_prices(
        *Store(spark, data_dir).read_all("skus", "sku_prices")
    )


def forecast_review_counts(
    spark: SparkSession, data_dir: str, cutoff: datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast each product's review count and return it with the actual count from later scrapes."""
    return forecasts.compute_review_forecasts(
        Store(spark, data_dir).read("sku_history"), cutoff
    )


def predict_price_cut(
    spark: SparkSession, data_dir: str, month: date = FORECAST_CUTOFF
) -> DataFrame:
    """Estimate from the history which products are likely to be marked down in a month."""
    return forecasts.predict_price_cut_probabilities(
        Store(spark, data_dir).read("sku_history"), month
    )
