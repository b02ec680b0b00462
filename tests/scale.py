"""Helpers for exercising large-table code paths on small test data."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from shelfwatch.operators import hot_keys
from shelfwatch.plans.market import tiers

_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def treated_as_large(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable auto-broadcast and lower thresholds so joins are salted and even small groups are split."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(hot_keys, "HOT_KEY_ROWS", 3)
        patch.setattr(hot_keys, "MAX_WINDOW_ROWS", 5)
        patch.setattr(tiers, "MAX_PRICES_PER_TASK", 8)
        for key, value in _SETTINGS.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in _SETTINGS:
                spark.conf.unset(key)
