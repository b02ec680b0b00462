"""Revenue estimate used by all market share metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def revenue_index(ratings_col: str = "ratings", price_col: str = "price") -> Column:
    """Return review count times price as a bigint. Reviews are a proxy for units sold; a null count is treated as 0."""
    return F.coalesce(ratings_col, F.lit(0)).cast("bigint") * F.col(price_col)


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(part, total) * 100
