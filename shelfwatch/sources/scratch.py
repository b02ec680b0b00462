"""Materialize intermediate results to shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.sources.files import Location, TemporaryFolder


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise ValueError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the checkpoint folder. It is deleted on application exit."""
    return TemporaryFolder(spark, get_checkpoint_folder(spark)).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table once and read it back.

    This truncates the lineage like a checkpoint, but also gives downstream plans accurate size
    statistics and column pruning.
    """
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def scratch_table(rows: DataFrame, fixed_order: bool = False) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block, so long-running jobs don't leak scratch files.

    Spark reads equally sized files in file system listing order, or by name if ``fixed_order`` is set.
    """
    spark = rows.sparkSession
    with closing(TemporaryFolder(spark, get_checkpoint_folder(spark))) as folder:
        yield _write_and_read(rows, folder.path, fixed_order)


def _write_and_read(
    rows: DataFrame, folder: str, fixed_order: bool = False
) -> DataFrame:
    spark = rows.sparkSession
    table_path = f"{folder}/rows"
    rows.write.parquet(table_path)
    paths = [table_path]
    if fixed_order:
        paths = [
            f"{table_path}/{name}"
            for name in Location(spark, table_path).children()
            if name.endswith(".parquet")
        ]
    return spark.read.schema(rows.schema).parquet(*paths)
