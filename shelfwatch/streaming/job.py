"""Write streams to a store with exactly-once semantics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.sources.scratch import scratch_table
from shelfwatch.sources.store import DailyTable, Store


@dataclass(frozen=True)
class StreamJob:
    """A stream of ``rows`` and a ``write`` callback that commits each micro-batch to the store under a write ID.

    The checkpoint is kept in the store under the job's ``name``. On restart, Spark replays the unfinished
    micro-batch with the same batch ID. This produces the same write ID, making writes idempotent.
    The write ID also identifies the checkpoint: if the checkpoint is deleted, all input files are reprocessed as new.
    """

    name: str
    store: Store
    rows: DataFrame
    write: Callable[[DataFrame, str], None]

    def run(self) -> None:
        """Process all available input and return, raising if the query fails."""
        self._start(availableNow=True).awaitTermination()

    def start(self, trigger_interval: str) -> StreamingQuery:
        """Start the query in the background with a processing-time trigger such as ``2 minutes``."""
        return self._start(processingTime=trigger_interval)

    def _start(self, **trigger: bool | str) -> StreamingQuery:
        return (
            self.rows.writeStream.outputMode("update")
            .foreachBatch(self._write_batch)
            .option("checkpointLocation", f"{self.store.root}/_streams/{self.name}")
            .trigger(**trigger)
            .start()
        )

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        self.write(batch, f"{self.name}-{query_id[:8]}-{batch_id}")


def append_deduplicated(
    table: DailyTable, df: DataFrame, keys: Sequence[str], write_id: str
) -> None:
    """Append the distinct rows of ``df`` whose ``keys`` aren't in the table yet. ``keys`` must include ``created``.

    The target table serves as the deduplication state, avoiding a second copy in a state store. Only the day
    partitions present in ``df`` are read, however late a row arrives.
    """
    with scratch_table(df.distinct()) as incoming:
        if days := incoming.agg(F.collect_set(F.to_date("created"))).first()[0]:
            join_condition = F.expr(
                " AND ".join(f"new.{key} <=> seen.{key}" for key in keys)
            )
            table.append(
                incoming.alias("new").join(
                    table.read_days(days).alias("seen"), join_condition, "left_anti"
                ),
                write_id,
            )
