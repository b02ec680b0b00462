"""Collapse a time series into state intervals (gaps and islands) without shuffling a whole series to one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def compute_state_intervals(
    df: DataFrame,
    key: str,
    time_col: str,
    slice_col: str,
    state_col: str,
    measure_col: str,
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows with the same state. Timestamps must be unique per key.

    The output has the key, ``state``, ``started``, ``last_seen``, ``ended`` (the start of the next interval,
    or null), ``observations`` (the row count) and ``lowest`` (the minimum of ``measure_col``).

    Intervals are first computed within each time slice in ``slice_col``. Only a slice's first and last intervals
    can cross its boundaries, so at most two per slice are shuffled to a single task to be merged.
    """
    point_intervals = df.select(
        key,
        F.col(slice_col).alias("part"),
        F.col(state_col).alias("state"),
        F.col(time_col).alias("started"),
        F.col(time_col).alias("last_seen"),
        F.lit(None).cast("timestamp_ntz").alias("ended"),
        F.lit(1).alias("observations"),
        F.col(measure_col).alias("lowest"),
        F.lit(True).alias("may_continue"),
    )
    slice_intervals = _merge_adjacent_intervals(point_intervals, key)
    regrouped_intervals = slice_intervals.withColumn(
        "part", F.expr("if(may_continue OR ended IS NULL, NULL, part)")
    )
    return _merge_adjacent_intervals(regrouped_intervals, key).drop(
        "part", "may_continue"
    )


def _merge_adjacent_intervals(intervals: DataFrame, key: str) -> DataFrame:
    """Per key and ``part``, merge each interval flagged ``may_continue`` into the previous one if their states match."""
    ordered_window = Window.partitionBy(key, "part").orderBy("started")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_continuation = F.col("may_continue") & F.lag("state").over(
        ordered_window
    ).eqNullSafe(F.col("state"))
    boundary_cols = {
        "begins": (~is_continuation).cast("int"),
        "ended": F.coalesce("ended", F.lead("started").over(ordered_window)),
    }
    return (
        intervals.withColumns(boundary_cols)
        .withColumn("run", F.sum("begins").over(running_window))
        .groupBy(key, "part", "run", "state")
        .agg(
            F.min("started").alias("started"),
            F.max("last_seen").alias("last_seen"),
            F.max_by("ended", "started").alias("ended"),
            F.sum("observations").alias("observations"),
            F.min("lowest").alias("lowest"),
        )
        .withColumn("may_continue", F.expr("run = 1"))
        .drop("run")
    )
