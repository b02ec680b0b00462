"""Generate surrogate ids for new rows without a global sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ID_BUCKETS = 16_384


def get_max_id(df: DataFrame) -> Column:
    """Return the maximum ``id`` in ``df``, with a lower bound of 0, as a scalar subquery."""
    return df.selectExpr("greatest(max(id), 0)").scalar()


def with_surrogate_ids(
    df: DataFrame, natural_key: Sequence[str], above: Column
) -> DataFrame:
    """Prepend a unique ``id`` column with values greater than ``above``.

    Rows are bucketed by a hash of ``natural_key``, the columns that uniquely identify them. Bucket *k* assigns
    the offsets *k*, *k* + ``ID_BUCKETS`` and so on. Ids have gaps, but are deterministic and independent of
    partitioning, so a retried task assigns the same ids.
    """
    bucket = F.pmod(F.xxhash64(*natural_key), F.lit(ID_BUCKETS))
    index_in_bucket = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*natural_key))
        .cast("bigint")
        - 1
    )
    return df.select(
        (above + 1 + index_in_bucket * ID_BUCKETS + bucket).alias("id"), "*"
    )
