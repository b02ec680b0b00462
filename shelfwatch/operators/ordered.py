"""Running aggregates and ntiles over groups that are too large for one task.

A standard window shuffles a whole group to one task. Here each group is split into contiguous slices
of its sort order. One window runs within each slice, and a second window over the per-slice aggregates
computes the offset that each slice inherits from the preceding ones.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.times import epoch_hours
from shelfwatch.operators import hot_keys
from shelfwatch.operators.groups import skew_safe_join, filter_non_null_keys
from shelfwatch.sources.scratch import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate of ``value``: combining per-slice results is equivalent to a single pass."""

    value: Column
    reduce: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    depends_on_order: bool = False

    def summarise(self, sort_key: Column | str) -> Column:
        if self.depends_on_order:
            return F.max_by(self.value, F.nvl2(self.value, sort_key, F.lit(None)))
        return self.reduce(self.value)


def total(value: Column) -> RunningAggregate:
    """Build a running sum, which is 0 for an empty frame."""
    return RunningAggregate(
        value, F.sum, lambda acc, x: F.zeroifnull(acc) + F.zeroifnull(x)
    )


def highest(value: Column) -> RunningAggregate:
    """Build a running maximum, which is null for an empty frame."""
    return RunningAggregate(value, F.max, F.greatest)


def last_known(value: Column) -> RunningAggregate:
    """Build a running aggregate that returns the last non-null value."""
    return RunningAggregate(
        value,
        lambda values: F.last(values, ignorenulls=True),
        lambda acc, x: F.coalesce(x, acc),
        depends_on_order=True,
    )


def int_range_bucket(col_name: str) -> Column:
    """Bucket distinct 32-bit integers by range, into at most 65,536 slices of at most 65,536 rows each."""
    return F.shiftright(F.zeroifnull(col_name), 16)


def time_slice(time_col: str, is_large: Column) -> Column:
    """Return an hourly slice id for keys flagged by ``is_large``, and null for all other keys."""
    return F.when(is_large, epoch_hours(time_col))


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    slice_by: Column | None = None,
    group_totals: Mapping[str, Column] | None = None,
    **folds: RunningAggregate,
) -> DataFrame:
    """Add a column per aggregate in ``folds``, computed over the group's preceding rows in ascending ``order_by``.

    ``slice_by`` must be non-decreasing in the sort order, and may be null for a whole group that needs no slicing;
    see ``time_slice`` and ``int_range_bucket``. If omitted, rows are range-partitioned into evenly sized slices,
    which handles any distribution but costs a shuffle and a scratch table. ``group_totals`` defines additional
    columns, each summed over an entire sliced group. Keys must not be null.
    """
    if slice_by is None:
        sliced = materialize(
            df.repartitionByRange(*keys, *order_by).withColumn(
                "_slice", F.spark_partition_id()
            )
        )
    else:
        sliced = df.withColumn("_slice", slice_by)
    slice_keys = [*keys, "_slice"]
    sliced = filter_non_null_keys(sliced, keys)
    group_window = Window.partitionBy(*keys)
    preceding_slices = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    sort_key = order_by[0] if len(order_by) == 1 else F.struct(*order_by)
    slice_aggs = [agg.summarise(sort_key).alias(name) for name, agg in folds.items()]
    offset_cols = [
        agg.reduce(F.col(name)).over(preceding_slices).alias(f"_{name}")
        for name, agg in folds.items()
    ]
    for name, value in (group_totals or {}).items():
        slice_aggs.append(F.sum(value).alias(name))
        offset_cols.append(F.sum(name).over(group_window).alias(name))
    offsets = (
        sliced.filter("_slice IS NOT NULL")
        .groupBy(*slice_keys)
        .agg(*slice_aggs)
        .select(*slice_keys, *offset_cols)
    )

    return (
        sliced.withColumns(
            {
                name: agg.reduce(agg.value).over(preceding_rows)
                for name, agg in folds.items()
            }
        )
        .join(offsets, slice_keys, "left")
        .withColumns(
            {
                name: agg.combine(F.col(f"_{name}"), F.col(name))
                for name, agg in folds.items()
            }
        )
        .drop("_slice", *(f"_{name}" for name in folds))
    )


def with_ntile(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    num_tiles: int,
    name: str,
) -> DataFrame:
    """Add an ``ntile`` column for a few large groups, splitting each into ``num_tiles`` tiles, larger tiles first."""
    ranked = with_running_aggregates(
        df, keys, order_by, group_totals={"_size": F.lit(1)}, _before=total(F.lit(1))
    )
    base_size = f"(_size DIV {num_tiles})"
    remainder = f"(_size % {num_tiles})"
    ntile_expr = f"""
        CASE WHEN _before < {remainder} * ({base_size} + 1) THEN _before DIV ({base_size} + 1)
             ELSE (_before - {remainder}) DIV {base_size}
        END + 1"""
    return ranked.select(*df.columns, F.expr(ntile_expr).cast("int").alias(name))


def with_ntile_for_small_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    num_tiles: int,
    name: str,
    size_proxy: DataFrame | None = None,
) -> DataFrame:
    """Add an ``ntile`` column for many, mostly small groups, slicing only those above ``MAX_WINDOW_ROWS``.

    If ``df`` is expensive to compute, pass a cheaper ``size_proxy`` to rule out oversized groups. The count of its
    most frequent row must be an upper bound on the group size.
    """
    ntile_expr = F.ntile(num_tiles).over(Window.partitionBy(*keys).orderBy(*order_by))
    is_large = (F.count("*") > hot_keys.MAX_WINDOW_ROWS).alias("_large")
    size_proxy = df.select(*keys) if size_proxy is None else size_proxy
    if size_proxy.groupBy(*size_proxy.columns).agg(is_large).filter("_large").isEmpty():
        return df.withColumn(name, ntile_expr)

    # A unique row id allows even duplicate rows to be distributed across tasks.
    indexed = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    large_groups = materialize(indexed.groupBy(*keys).agg(is_large).filter("_large"))
    flagged = skew_safe_join(indexed, large_groups, keys, ["_row"])
    small_ntiles = flagged.filter("_large IS NULL").withColumn(name, ntile_expr)
    large_ntiles = with_ntile(
        flagged.filter("_large"), keys, [*order_by, "_row"], num_tiles, name
    )
    return small_ntiles.unionByName(large_ntiles).select(*df.columns, name)
