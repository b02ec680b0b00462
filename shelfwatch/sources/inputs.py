"""Batch and streaming readers for scraped input. Schemas are always explicit, never inferred."""

import re
from collections.abc import Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from shelfwatch.operators.ordered import total, with_running_aggregates
from shelfwatch.schemas import INPUT_TABLES, RECORD_KEYS
from shelfwatch.sources.files import Location

_LINE_SCHEMA = "json_text string"
_NUMBERED_FILE_PATTERN = r"\A(0|-?[1-9][0-9]*)\.jsonl\z"


def read_input(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the Parquet files at ``path`` with the schema of an input ``table``."""
    return spark.read.schema(INPUT_TABLES[table]).parquet(str(path))


def read_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files at ``path``, a folder or a single file, with the schema of an input ``table``."""
    # The file source requires a plain path to be a folder; an exact-match glob also accepts a single file.
    parent, separator, name = re.sub(
        r"[\\*?\[\]{},]", r"\\\g<0>", str(path).rstrip("/")
    ).rpartition("/")
    return (
        _build_stream_reader(spark, files_per_batch)
        .schema(INPUT_TABLES[table])
        .parquet(f"{parent}{separator}{{{name}}}")
    )


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the JSON Lines files in ``folder`` as ``landing_lines`` rows, including blank lines."""
    return number_lines(
        _with_file_metadata(
            spark.read.schema(_LINE_SCHEMA).text(str(folder)), str(folder)
        )
    )


def stream_landing_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from JSON Lines files. Apply ``number_lines`` to each micro-batch to get ``landing_lines``."""
    return _with_file_metadata(
        _build_stream_reader(spark, files_per_batch)
        .schema(_LINE_SCHEMA)
        .text(str(folder)),
        str(folder),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Assign ``batch_id`` and ``line_no`` to ``lines``, which must still be in read order.

    The file ``12.jsonl`` gets batch ID 12. Files that don't match this naming pattern exactly get a 64-bit hash of
    their relative path to keep IDs unique, and ``file`` retains the path. Line numbers start at 1 in each file and
    continue across the blocks of a large file.
    """
    batch_id = F.coalesce(
        F.regexp_extract("file", _NUMBERED_FILE_PATTERN, 1).try_cast("bigint"),
        F.xxhash64("file"),
    )
    indexed = lines.withColumn("place", F.monotonically_increasing_id())
    numbered = with_running_aggregates(
        indexed, ["file"], ["place"], F.col("file_block_start"), earlier=total(F.lit(1))
    )
    return numbered.select(
        batch_id.alias("batch_id"),
        F.expr("earlier + 1 AS line_no"),
        "json_text",
        "file",
    )


def records_from_maps(
    spark: SparkSession, records: Iterable[Mapping[str, str | None]], batch_id: int
) -> DataFrame:
    """Build a ``raw_listings`` DataFrame from one run's records, keyed by the scraper's JSON field names.

    Missing keys become null. Intended for the few hundred records of a single run; load larger inputs from files.
    """
    rows = [(batch_id, *(record.get(key) for key in RECORD_KEYS)) for record in records]
    return spark.createDataFrame(rows, INPUT_TABLES["raw_listings"])


def _with_file_metadata(lines: DataFrame, folder: str) -> DataFrame:
    """Add each line's block offset and ``file``, its path relative to the non-glob prefix of ``folder``."""
    base_uri = re.sub(
        r"/[^/]*[*?\[{].*", "", unquote(Location(lines.sparkSession, folder).uri())
    )
    depth = len(re.findall("[^/]+", base_uri))
    relative_path = F.regexp_replace(
        "_metadata.file_path", rf"\A(?:[^/]+/+){{0,{depth}}}", ""
    )
    return lines.select(
        "json_text", relative_path.alias("file"), "_metadata.file_block_start"
    )


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default Spark ignores files modified over a week before the newest one, which could drop late-arriving files.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
