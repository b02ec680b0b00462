"""Benchmark contamination detection using winnowing fingerprints.

See Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting" (2003). A window's
fingerprint is the minimum hash of its k-grams. Adjacent windows usually share a fingerprint, so few are stored.
Equal windows always have equal fingerprints, so no shared span of at least one window can be missed.

Document fingerprints are joined to benchmark fingerprints. Each candidate match is expanded into its windows, which
are verified by exact word comparison, and overlapping windows are merged into spans. A bounded-size Bloom filter
drops nearly all non-matching fingerprints before the shuffle. There is no limit on the size of the benchmark.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.batches import bounded_batches, set_default_arrow_batch_size
from shelfwatch.llm.words import (
    ALPHANUMERIC,
    counts_to_offsets,
    hash_ngrams,
    hash_words,
    concat_ranges,
    mix64,
    split_words,
)
from shelfwatch.operators.groups import skew_safe_join
from shelfwatch.operators.sizes import repartition_small_input
from shelfwatch.sources.scratch import materialize

_FINGERPRINTS_SCHEMA = "array<struct<fingerprint: bigint, window_words: bigint, start: bigint, context: string>>"
_BATCH_BYTES = 1 << 19
_FILTER_BITS_PER_ENTRY = 64
_MAX_FILTER_BITS = 1 << 27
_FILTER_PROBES = 3


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Find the spans of each document's full ``text`` that match a window of a benchmark item (``item_id, text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window is any
    ``window_words`` consecutive words of an item, or the entire item if it is shorter. The result has ``doc_id``,
    ``text_hash`` (to distinguish rows with the same id), ``n_words``, ``n_hit`` (the number of words covered by a
    match), ``spans`` (merged matches, with zero-based ``start`` and exclusive ``end``) and sorted ``item_ids``.

    Null texts have no words, and items without words never match. Every input row produces one output row, including
    duplicates and rows with a null id. Item ids are deduplicated; items with a null id still match but are not listed.
    Either table may be empty, and other columns are ignored.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    items = benchmark.select("item_id", "text")
    item_fingerprints = materialize(
        _with_fingerprints(items, window_words).select("item_id", F.inline("marks"))
    )
    lengths = item_fingerprints.agg(F.collect_set("window_words")).first()[0]
    fingerprints = materialize(item_fingerprints.select("fingerprint").distinct())
    item_ids = F.sort_array(F.collect_set("item_id")).alias("holders")
    item_windows = materialize(
        _expand_windows(item_fingerprints).groupBy("fingerprint", "words").agg(item_ids)
    )

    rows = repartition_small_input(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    )
    fingerprinted = _with_fingerprints(
        rows, window_words, lengths, BloomFilter(fingerprints)
    )
    fingerprinted = materialize(
        fingerprinted.withColumn("row", F.monotonically_increasing_id())
    )
    candidates = skew_safe_join(
        fingerprinted.select("row", F.inline("marks")),
        fingerprints,
        ["fingerprint"],
        ["row"],
        "inner",
    )
    matches = skew_safe_join(
        _expand_windows(candidates),
        item_windows,
        ["fingerprint", "words"],
        ["row"],
        "inner",
    )

    positions = F.expr("sequence(start, start + window_words - 1)")
    overlaps = matches.groupBy("row").agg(
        _collect_sorted_union(positions).alias("places"),
        _collect_sorted_union(F.col("holders")).alias("ids"),
    )
    return (
        fingerprinted.join(overlaps, "row", "left")
        .withColumns({name: F.coalesce(name, F.array()) for name in ("places", "ids")})
        .select(
            "doc_id",
            "text_hash",
            "n_words",
            F.size("places").cast("bigint").alias("n_hit"),
            _consecutive_ranges(F.col("places")).alias("spans"),
            F.col("ids").alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop the rows of ``docs`` in which ``benchmark_overlap`` finds a match, preserving all columns."""
    contaminated = benchmark_overlap(docs, benchmark, window_words).filter("n_hit > 0")
    keys = materialize(
        contaminated.select(F.struct("doc_id", "text_hash").alias("key")).distinct()
    )
    join_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    return (
        docs.select(join_key.alias("key"), F.struct("*").alias("row"))
        .join(keys, "key", "left_anti")
        .select("row.*")
    )


class BloomFilter:
    """A Bloom filter over distinct fingerprints, capped at 16 MB. The false positive rate rises as it fills."""

    def __init__(self, fingerprints: DataFrame):
        self._size = size = min(
            (fingerprints.count() + 1) * _FILTER_BITS_PER_ENTRY, _MAX_FILTER_BITS
        )

        def compute_masks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for probe in range(_FILTER_PROBES):
                    slots, masks = _bloom_bit_positions(
                        batch["fingerprint"].to_numpy(), probe, size
                    )
                    yield pa.record_batch({"slot": slots, "bits": masks})

        probe_masks = fingerprints.mapInArrow(compute_masks, "slot bigint, bits bigint")
        slot_masks = (
            probe_masks.groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
        )
        self._slots = np.zeros(size // 64, np.int64)
        self._slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()

    def passing(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the indices of the ``fingerprints`` that may be in the filter."""
        indices = np.arange(len(fingerprints))
        for probe in range(_FILTER_PROBES):
            slots, masks = _bloom_bit_positions(
                fingerprints[indices], probe, self._size
            )
            indices = indices[self._slots[slots] & masks != 0]
        return indices


def winnow(
    hashes: np.ndarray, window_starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint the windows of ``length`` words at ``window_starts``, which must be in ascending order.

    Returns the fingerprint, start position and word count of each run of adjacent windows with the same fingerprint.
    """
    ngram_size = (length + 1) // 2
    ngram_hashes = hash_ngrams(hashes, ngram_size)
    num_windows = max(len(hashes) - length + 1, 0)
    min_hashes = reduce(
        np.minimum,
        (
            ngram_hashes[shift : shift + num_windows]
            for shift in range(length - ngram_size + 1)
        ),
    )
    fingerprints = min_hashes[window_starts].view(np.int64) ^ length
    run_starts = np.flatnonzero(
        (np.diff(fingerprints, prepend=0) != 0)
        | (np.diff(window_starts, prepend=-2) != 1)
    )
    return (
        fingerprints[run_starts],
        window_starts[run_starts],
        np.diff(run_starts, append=len(window_starts)) + length - 1,
    )


def _bloom_bit_positions(
    fingerprints: np.ndarray, probe: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    positions = (mix64(fingerprints + probe) % np.uint64(size)).astype(np.int64)
    return positions >> 6, 1 << (positions & 63)


def _with_fingerprints(
    df: DataFrame,
    window_words: int,
    lengths: list[int] | None = None,
    bloom_filter: BloomFilter | None = None,
) -> DataFrame:
    """Replace ``text`` with ``n_words`` and ``marks``, an array of fingerprints and the words their windows cover.

    Documents are winnowed once per window length in ``lengths``. If it is None, each text is treated as a benchmark
    item and uses a single length: the smaller of its word count and ``window_words``.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "text", _BATCH_BYTES):
            words, offsets = split_words(batch["text"], ALPHANUMERIC)
            counts = np.diff(offsets)
            # Insert a separator after each text so runs of one-word windows cannot cross text boundaries.
            hashes = np.insert(hash_words(words), offsets[1:], 0)
            text_starts = offsets[:-1] + np.arange(len(counts))
            capped_lengths = np.minimum(counts, window_words)
            runs = [np.zeros((4, 0), np.int64)]
            for length in (
                np.unique(capped_lengths[counts > 0]).tolist()
                if lengths is None
                else lengths
            ):
                is_eligible = (
                    capped_lengths == length if lengths is None else counts >= length
                )
                fingerprints, starts, sizes = winnow(
                    hashes,
                    concat_ranges(text_starts, (counts - length + 1) * is_eligible),
                    length,
                )
                indices = (
                    bloom_filter.passing(fingerprints)
                    if bloom_filter
                    else np.arange(len(fingerprints))
                )
                runs.append(
                    np.stack(
                        [
                            starts[indices],
                            sizes[indices],
                            fingerprints[indices],
                            np.full(len(indices), length),
                        ]
                    )
                )

            runs = np.concatenate(runs, axis=1)
            starts, sizes, fingerprints, window_lengths = runs[:, np.argsort(runs[0])]
            text_indices = np.searchsorted(text_starts, starts, "right") - 1
            contexts = _join_word_spans(words, starts - text_indices, sizes)
            records = pa.StructArray.from_arrays(
                [
                    fingerprints,
                    window_lengths,
                    starts - text_starts[text_indices],
                    contexts,
                ],
                ["fingerprint", "window_words", "start", "context"],
            )
            per_text = pa.ListArray.from_arrays(
                counts_to_offsets(np.bincount(text_indices, minlength=len(counts))),
                records,
            )
            yield batch.drop_columns("text").append_column(
                "n_words", pa.array(counts)
            ).append_column("marks", per_text)

    return df.mapInArrow(
        fingerprint_batches,
        f"{df.drop('text').schema.toDDL()}, n_words bigint, marks {_FINGERPRINTS_SCHEMA}",
    )


def _join_word_spans(
    words: pa.Array, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Join each span of ``words``, given by ``starts`` and ``sizes``, into a space-separated string."""
    spans = pa.ListArray.from_arrays(
        counts_to_offsets(sizes),
        words.take(concat_ranges(starts, sizes)).cast(pa.binary()),
    )
    return pc.binary_join(spans, b" ").view(pa.string())


def _expand_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint record into one row per window, with that window's ``start`` and ``words``."""
    windows_expr = "transform(sequence(1, size(context) - window_words + 1), n -> slice(context, int(n), int(window_words)))"
    return (
        fingerprints.withColumn("context", F.split("context", " "))
        .select("*", F.posexplode(F.expr(windows_expr)).alias("shift", "words"))
        .withColumns(
            {
                "start": F.col("start") + F.col("shift"),
                "words": F.array_join("words", " "),
            }
        )
        .drop("context", "shift")
    )


def _collect_sorted_union(arrays: Column) -> Column:
    """Aggregate arrays into their sorted distinct elements.

    Identical arrays are collected only once, because all windows of a shared template have the same item ids.
    """
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))


def _consecutive_ranges(places: Column) -> Column:
    """Collapse a sorted array of positions into half-open ranges of consecutive values."""
    starts = F.filter(places, lambda pos, i: ~F.get(places, i - 1).eqNullSafe(pos - 1))
    inclusive_ends = F.filter(
        places, lambda pos, i: ~F.get(places, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        starts,
        inclusive_ends,
        lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
    )
