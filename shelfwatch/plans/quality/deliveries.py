"""Data quality checks to run on batches of scraped records before they are loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.defaults import UNKNOWN_BRAND
from shelfwatch.functions.listing_text import price_cents, price_digits
from shelfwatch.functions.times import seconds_between
from shelfwatch.operators.groups import skew_safe_join, with_group_aggregates
from shelfwatch.operators.ordered import highest, with_running_aggregates
from shelfwatch.plans.intake.listings import validate_records
from shelfwatch.schemas import RECORD
from shelfwatch.sources.scratch import materialize


def build_quality_report(records: DataFrame) -> DataFrame:
    """Count the rejected, duplicate, unrated and unbranded records in each batch, to detect broken scrapes."""
    deduplicated = records.groupBy("batch_id", *RECORD.names).agg(
        F.count("*").alias("copies")
    )
    rejected_count_sql = "sum(if(reason IS NULL, 0, copies))"
    return (
        validate_records(deduplicated)
        .groupBy("batch_id")
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr(f"{rejected_count_sql} AS rejected_rows"),
            F.expr(f"{rejected_count_sql} / sum(copies) AS rejected_share"),
            F.expr("sum(copies) - count(*) AS repeated_rows"),
            F.expr(
                "sum(if(reason IS NULL AND ratings IS NULL, copies, 0)) AS unrated_rows"
            ),
            F.expr(
                f"sum(if(reason IS NULL AND brand = '{UNKNOWN_BRAND}', copies, 0)) AS unbranded_rows"
            ),
            F.expr("count(DISTINCT if(reason IS NULL, sku_id, NULL)) AS sku_count"),
        )
    )


def find_duplicate_batches(records: DataFrame) -> DataFrame:
    """Find batches that contain the same multiset of records as a batch with a lower id.

    A batch's fingerprint is its row count and the sums of three 64-bit record hashes. The sums are independent of
    row order and are aggregated map-side, so no batch needs to be sorted or collected.
    """
    # Prefix each string with its length, or -1 for null, because the hash would otherwise skip nulls.
    hash_args = ", ".join(
        f"coalesce(octet_length({name}), -1), {name}" for name in RECORD.names
    )
    hash_sums = {
        f"sum_{seed}": f"sum(CAST(xxhash64({seed}, {hash_args}) AS DECIMAL(28)))"
        for seed in range(3)
    }
    fingerprint = {"row_count": "count(*)", **hash_sums}
    batches = materialize(
        records.groupBy("batch_id").agg(
            *(F.expr(f"{expr} AS {name}") for name, expr in fingerprint.items())
        )
    )
    return (
        with_group_aggregates(
            batches,
            list(fingerprint),
            spread_by=["batch_id"],
            first_batch_id=F.min("batch_id"),
        )
        .filter("batch_id > first_batch_id")
        .select("batch_id", "first_batch_id", "row_count")
    )


def late(listings: DataFrame) -> DataFrame:
    """Find late-arriving batches, in which some SKU's latest event time is older than in an earlier batch."""
    event_times = listings.groupBy("sku_id", "batch_id").agg(
        F.max("created").alias("time")
    )
    event_time = F.col("time")
    max_event_time = F.col("newest")
    return (
        with_running_aggregates(
            event_times, ["sku_id"], ["batch_id"], newest=highest(event_time)
        )
        .withColumn(
            "lag",
            F.when(
                max_event_time > event_time, seconds_between(event_time, max_event_time)
            ),
        )
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("sku_count"),
            F.count("lag").alias("overtaken_skus"),
            F.max("lag").alias("max_lag_seconds"),
        )
        .filter("overtaken_skus > 0")
    )


def find_sku_conflicts(listings: DataFrame) -> DataFrame:
    """Find SKUs with more than one brand, name or price within a batch."""
    key_cols = ("batch_id", "sku_id")
    value_cols = ("brand", "product", "price")
    variants = materialize(
        listings.groupBy(*key_cols, *value_cols).agg(F.count("*").alias("copies"))
    )
    # The distinct counts shuffle each row three times, so compute them only for the few conflicting SKUs.
    conflicts = (
        variants.groupBy(*key_cols)
        .agg(F.count("*").alias("variants"), F.sum("copies").alias("listing_count"))
        .filter("variants > 1")
    )
    return (
        skew_safe_join(variants, conflicts, key_cols, spread_by=value_cols, how="inner")
        .groupBy(*key_cols, "listing_count")
        .agg(
            *(F.count_distinct(name).alias(f"{name}_count") for name in value_cols),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )


def validate_price_texts(records: DataFrame) -> DataFrame:
    """Return each distinct price string with a ``verdict`` on whether its digits alone give its value in cents."""
    verdict_sql = """
        CASE WHEN digits_price IS NULL THEN 'unreadable'
             WHEN cents IS NULL THEN 'not_plain'
             WHEN cents != digits_price THEN 'wrong_unit'
             ELSE 'ok'
        END"""
    return (
        records.filter("price IS NOT NULL")
        .groupBy(F.col("price").alias("price_text"))
        .agg(F.count("*").alias("row_count"))
        .withColumn("digits_price", price_digits("price_text"))
        .withColumn(
            "cents",
            F.when(F.col("digits_price").isNotNull(), price_cents("price_text")),
        )
        .withColumn("verdict", F.expr(verdict_sql))
    )
