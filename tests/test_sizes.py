"""Tests that input is repartitioned only when the extra parallelism is worth the shuffle."""

import pytest

from shelfwatch.operators.sizes import repartition_small_input


@pytest.mark.parametrize(
    ("rows", "tasks"), [(5, 1), (7_000, 3), (100_000, 8), (10_000_000, 1)]
)
def test_repartition_skips_tiny_and_large_inputs(spark, rows, tasks):
    assert (
        repartition_small_input(
            spark.range(rows, numPartitions=1)
        ).rdd.getNumPartitions()
        == tasks
    )
