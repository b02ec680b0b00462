"""Spark session setup for the command-line interface. The library itself works with any session."""

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of each expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One load exceeds the default codegen cache size, so a stream would recompile every class on each micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    local_cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session on the cluster set by ``spark-submit``, or in local mode with ``local_cores`` cores."""
    config = dict(_SETTINGS)
    if local_cores:
        config |= {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
            # Local files are cheap to open, so even small ones are worth splitting across cores.
            "spark.sql.files.openCostInBytes": "128k",
            # A single session needs no artifact isolation, and generated code compiles faster without it.
            "spark.sql.artifact.isolation.enabled": "false",
        }
    return (
        SparkSession.builder.appName("shelfwatch")
        .config(map=config | (settings or {}))
        .getOrCreate()
    )
