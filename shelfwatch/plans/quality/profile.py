"""Data profiling: scrape coverage, frequent values and samples for manual review."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.times import seconds_between
from shelfwatch.operators.groups import union_by_name
from shelfwatch.operators.ordered import last_known, with_running_aggregates
from shelfwatch.sources.scratch import materialize


def compute_keyword_coverage(
    listings: DataFrame, search_keywords: DataFrame
) -> DataFrame:
    """Compute scrape frequency, recency and the longest gap between runs for each configured or scraped keyword."""
    # Stack run times and SKU IDs into separate rows to deduplicate both in a single scan of the listings.
    stacked = listings.selectExpr(
        "keyword", "stack(2, created, NULL, NULL, sku_id) AS (created, sku_id)"
    )
    deduplicated = materialize(stacked.distinct())
    run_time = F.col("created")
    runs = deduplicated.filter("sku_id IS NULL")
    runs = with_running_aggregates(
        runs,
        ["keyword"],
        [run_time],
        slice_by=F.to_date(run_time),
        previous=last_known(run_time),
    )
    skus = deduplicated.filter("sku_id IS NOT NULL")
    configured = search_keywords.selectExpr("keyword", "true AS configured")
    return (
        union_by_name([runs, skus, configured])
        .groupBy("keyword")
        .agg(
            F.expr("count(configured) > 0 AS is_configured"),
            F.count("created").alias("run_count"),
            F.count("sku_id").alias("sku_count"),
            F.min("created").alias("first_run"),
            F.max("created").alias("last_run"),
            F.max(seconds_between(F.col("previous"), run_time)).alias(
                "longest_gap_seconds"
            ),
        )
    )


def find_frequent_values(
    records: DataFrame,
    columns: Sequence[str] = ("sku_id", "brand", "img_url"),
    inverse_support: int = 100,
) -> DataFrame:
    """Return the values of string ``columns`` found in at least ``1 / inverse_support`` of records, with counts.

    The first pass counts by hash bucket. A frequent value's bucket must also meet the threshold, and at most
    ``inverse_support`` buckets per column can. The second pass counts individual values in those buckets only,
    which gives exact counts without shuffling most of the long tail.
    """
    bucket_keys = ("column_name", "bucket")
    values = records.unpivot(
        [], list(columns), "column_name", "column_value"
    ).withColumn(
        "bucket", F.expr(f"pmod(xxhash64(column_value), {40 * inverse_support})")
    )
    frequent_buckets = (
        values.groupBy(*bucket_keys)
        .count()
        .withColumn("records", F.sum("count").over(Window.partitionBy("column_name")))
        .filter(f"count * {inverse_support} >= records")
    )
    return (
        values.filter("column_value IS NOT NULL")
        .join(F.broadcast(frequent_buckets), list(bucket_keys))
        .groupBy("column_name", "column_value", "records")
        .agg(F.count("*").alias("count_estimate"))
        .filter(f"count_estimate * {inverse_support} >= records")
        .drop("records")
    )


def sample_for_audit(
    listings: DataFrame, sample_size: int = 25, seed: int = 42
) -> DataFrame:
    """Uniformly sample ``sample_size`` distinct listings per keyword and add the keyword's ``population``.

    Selecting the rows with the lowest seeded hash makes the sample independent of input order and
    partitioning. Each task emits only its local top ``sample_size`` rows per keyword.
    """
    columns = ("keyword", "sku_id", "created", "price", "url")
    deduplicated = listings.select(*columns).distinct()
    sample_window = Window.partitionBy("keyword").orderBy(
        F.xxhash64(F.lit(seed), *columns), *columns
    )
    sampled = deduplicated.withColumn(
        "place", F.row_number().over(sample_window)
    ).filter(F.col("place") <= sample_size)
    populations = deduplicated.groupBy("keyword").agg(F.count("*").alias("population"))
    return sampled.join(populations, "keyword").drop("place")
