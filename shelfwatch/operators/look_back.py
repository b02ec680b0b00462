"""Rolling counts and minimums over a time-based lookback window."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.times import epoch_hours
from shelfwatch.operators.groups import filter_non_null_keys


def with_lookback_stats(
    df: DataFrame,
    key_col: str,
    time_col: str,
    value_col: str,
    days: int,
    is_hot_key: Column,
) -> DataFrame:
    """Add ``prior_count`` (row count) and ``prior_lowest`` (minimum value) per key over the preceding ``days``.

    The window includes its start but excludes the current row's timestamp. Timestamps must be unique per key, and
    keys must not be null. Keys for which ``is_hot_key`` is false use a plain sliding window.
    """
    window_sql = (
        f"OVER (PARTITION BY {key_col} ORDER BY {time_col} "
        f"RANGE BETWEEN INTERVAL {days} DAYS 0 SECONDS PRECEDING AND INTERVAL 0 DAYS 0.000001 SECONDS PRECEDING)"
    )
    series_df = filter_non_null_keys(df, [key_col]).select(key_col, time_col, value_col)
    window_exprs = (
        f"count(*) {window_sql} AS prior_count",
        f"min({value_col}) {window_sql} AS prior_lowest",
    )
    non_hot_stats = series_df.filter(~is_hot_key).selectExpr("*", *window_exprs)
    return non_hot_stats.union(
        _lookback_by_hour_bucket(
            series_df.filter(is_hot_key).toDF("key", "time", "value"), days
        )
    )


def _lookback_by_hour_bucket(df: DataFrame, days: int) -> DataFrame:
    """Compute lookback stats without sending a whole key to one task or rescanning the window for every row.

    Each window consists of a partial first hour, a range of full hours, and the row's own partial hour. Full hours
    are pre-aggregated to one row each. For the partial hours, every row gets an expiry event (``is_echo``) ``days``
    later, when it leaves the window. Within an hourly bucket, the original rows before a row then cover its own
    partial hour, and the expiry events at or after it cover the partial first hour.
    """
    full_hours_window = (
        Window.partitionBy("key").orderBy("hour").rangeBetween(1 - 24 * days, -1)
    )
    full_hour_stats = (
        df.groupBy("key", epoch_hours("time").alias("hour"))
        .agg(F.count("*").alias("count"), F.min("value").alias("lowest"))
        .withColumns(
            {
                "count": F.sum("count").over(full_hours_window),
                "lowest": F.min("lowest").over(full_hours_window),
            }
        )
    )
    hour_window = Window.partitionBy("key", "hour").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding = hour_window.orderBy("moment", "is_echo")
    following = hour_window.orderBy(F.desc("moment"), F.desc("is_echo"))
    original_value = F.expr("if(is_echo, NULL, value)")
    expiring_value = F.expr("if(is_echo, value, NULL)")
    partial_hour_exprs = {
        "count_at_ends": F.count(original_value).over(preceding)
        + F.count(expiring_value).over(following),
        "lowest_at_ends": F.least(
            F.min(original_value).over(preceding), F.min(expiring_value).over(following)
        ),
    }
    return (
        df.selectExpr(
            "*",
            f"stack(2, false, time, true, time + INTERVAL {days} DAYS) AS (is_echo, moment)",
        )
        .withColumn("hour", epoch_hours("moment"))
        .withColumns(partial_hour_exprs)
        .filter("NOT is_echo")
        .join(full_hour_stats, ["key", "hour"], "left")
        .selectExpr(
            *df.columns,
            "count_at_ends + coalesce(count, 0) AS prior_count",
            "least(lowest_at_ends, lowest) AS prior_lowest",
        )
    )
