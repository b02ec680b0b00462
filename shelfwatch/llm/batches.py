"""Size Arrow batches by bytes, since a row can range from a single line to a whole book."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from shelfwatch.llm.words import counts_to_offsets

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size to 4 MB unless the session already configures one. Results are unaffected.

    Several copies of each batch are held off-heap, which for documents adds up to hundreds of MB per core.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def bounded_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly so that each holds at most ``max_bytes`` in ``column``, plus one whole value."""
    for batch in batches:
        if batch.num_rows:
            offsets = counts_to_offsets(
                pc.binary_length(batch[column]).fill_null(0).to_numpy() + 1
            )
            slice_ids = offsets[:-1] * (offsets[-1] // max_bytes + 1) // offsets[-1]
            for start, end in pairwise(
                [0, *np.flatnonzero(np.diff(slice_ids)) + 1, batch.num_rows]
            ):
                yield batch.slice(start, end - start)
        # Arrow's pool would otherwise retain freed memory for the worker's lifetime, leaving it unavailable to numpy.
        pa.default_memory_pool().release_unused()


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive batches so that each one except the last holds at least ``min_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            merged = pa.concat_batches(buffer) if buffer[1:] else batch
            buffer = []
            buffered_bytes = 0
            yield merged
    if buffer:
        yield pa.concat_batches(buffer)
