"""Archive the history in monthly partitions, removing duplicates caused by repeated loads.

The archive is plain Parquet under a store's ``history_archive/year_month=yyyy_MM/``, so any tool can read it.
"""

import uuid
from collections.abc import Collection
from contextlib import closing

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.times import month_start, year_month
from shelfwatch.schemas import TABLES
from shelfwatch.sources.files import Location, TemporaryFolder
from shelfwatch.sources.store import Store

_ARCHIVE_DIR = "history_archive"
_BACKUP_DIR = "history_archive_replaced"


def deduplicate_history(history: DataFrame) -> DataFrame:
    """Deduplicate on all columns except ``id``, keeping the lowest ``id``."""
    dedup_cols = [name for name in history.columns if name != "id"]
    return (
        history.groupBy(*dedup_cols)
        .agg(F.min("id").alias("id"))
        .select(*history.columns)
    )


def archive_history(history: DataFrame, store: Store) -> None:
    """Overwrite the archive partition for each month in ``history``, leaving other partitions unchanged.

    All partitions are staged first, so ``history`` may be read from the archive itself. Replaced partitions are
    backed up next to the archive. If a run is interrupted while swapping partitions, rerun it to complete it.
    """
    spark = store.spark
    backup_dir = f"{store.root}/{_BACKUP_DIR}/{uuid.uuid4().hex}"
    deduped = (
        deduplicate_history(history)
        .withColumn("year_month", year_month("created"))
        .hint("rebalance", "year_month")
    )
    with closing(TemporaryFolder(spark, store.root)) as staging:
        deduped.write.parquet(f"{staging.path}/rows", partitionBy="year_month")
        staged_names = Location(spark, f"{staging.path}/rows").children()
        for partition in (
            name for name in staged_names if name.startswith("year_month=")
        ):
            target_path = f"{store.root}/{_ARCHIVE_DIR}/{partition}"
            if Location(spark, target_path).exists():
                Location(spark, target_path).move_to(f"{backup_dir}/{partition}")
            Location(spark, f"{staging.path}/rows/{partition}").move_to(target_path)


def list_backup_folders(store: Store) -> list[str]:
    """List the backup directories of replaced partitions, one per run. The library never deletes them."""
    backup_root = f"{store.root}/{_BACKUP_DIR}"
    return [
        f"{backup_root}/{name}"
        for name in Location(store.spark, backup_root).children()
    ]


def read_archive(store: Store, months: Collection[str] | None = None) -> DataFrame:
    """Read the archived history, optionally pruning partitions to the given ``months`` (``yyyy_MM``)."""
    archive_dir = f"{store.root}/{_ARCHIVE_DIR}"
    schema = TABLES["sku_history"]
    if not Location(store.spark, archive_dir).exists():
        return store.table("sku_history").read_paths([])
    df = store.spark.read.schema(f"{schema.toDDL()}, year_month string").parquet(
        archive_dir
    )
    return (
        df if months is None else df.filter(F.col("year_month").isin(*months))
    ).select(*schema.names)


def archive_summary(history: DataFrame, archive: DataFrame) -> DataFrame:
    """Return each month's history row count alongside the archive's row count and checksums."""
    month = month_start("created").alias("month")
    history_counts = history.groupBy(month).agg(F.count("*").alias("rows_read"))
    archive_stats = archive.groupBy(month).agg(
        F.count("*").alias("rows_kept"),
        F.count_distinct("sku_id").alias("sku_count"),
        F.sum("historical_price").alias("price_sum"),
        F.max("id").alias("max_id"),
    )
    return (
        history_counts.join(archive_stats, "month")
        .select(year_month("month").alias("year_month"), "*")
        .drop("month")
    )
