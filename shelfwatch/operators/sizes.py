"""DataFrame size estimates from query plan statistics, without triggering a job."""

from pyspark.sql import DataFrame

# Minimum input per task, to avoid task overhead and small output files.
_MIN_TASK_BYTES = 16 << 10


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the optimizer's estimate of ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= _get_broadcast_threshold(df)
    )


def has_small_input(df: DataFrame) -> bool:
    """Return whether every source table of ``df`` is within the broadcast threshold. Unknown sizes count as large."""
    return max(_input_sizes(df)) <= _get_broadcast_threshold(df)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition input that is too small on disk to be split but expensive per row. Larger input isn't shuffled."""
    if df.isStreaming or not has_small_input(df):
        return df
    num_partitions = min(
        sum(_input_sizes(df)) // _MIN_TASK_BYTES,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return df.repartition(num_partitions) if num_partitions > 1 else df


def _input_sizes(df: DataFrame) -> list[int]:
    leaf_nodes = df._jdf.queryExecution().withCachedData().collectLeaves()
    return [leaf_nodes.apply(i).stats().sizeInBytes() for i in range(leaf_nodes.size())]


def _get_broadcast_threshold(df: DataFrame) -> int:
    return df._jdf.sparkSession().sessionState().conf().autoBroadcastJoinThreshold()
