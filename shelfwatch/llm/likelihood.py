"""Document scoring by marginal probability under a unigram model of subword pieces.

Pieces never cross word boundaries, so a document's lattice is a chain of word lattices and its log probability is
the sum of the word log probabilities. Each distinct word in the corpus is therefore scored only once.

Texts are read once and stored as dictionary-encoded shards, each with its own word dictionary and its documents as
indices into it. Only the dictionaries are shuffled by word, so even the most frequent word has just one small row
per shard. Counts and scores are then joined back to the shards. The vocabulary is never pruned, collected or
broadcast.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.batches import bounded_batches, coalesce_batches
from shelfwatch.llm.lattice import Lattice, PieceModel
from shelfwatch.llm.words import (
    NOT_SPACE,
    dictionary_encode_words,
    split_words,
    segment_sums,
)
from shelfwatch.operators.sizes import repartition_small_input
from shelfwatch.sources.scratch import materialize

_SHARD_SCHEMA = (
    "doc_ids array<bigint>, held_out array<boolean>, bounds array<bigint>, places binary, "
    "words array<binary>, counts array<bigint>, training_docs bigint"
)
_SCORE_SCHEMA = "doc_id bigint, held_out boolean, n_words bigint, known_words bigint, log_counts double, log_prob double"
_LATTICE_BYTES = 1 << 17


def score_documents(
    docs: DataFrame,
    model: PieceModel,
    held_out: Column,
    passes: int = 2,
    prior_weight: float = 1_000.0,
    shard_bytes: int = 40 << 20,
) -> DataFrame:
    """Score each row's full ``text``, training only on rows where ``held_out`` is false or null.

    Texts are tokenised by splitting on ASCII whitespace, lower-casing A-Z and appending an end-of-text token.
    The result has ``doc_id``, ``held_out`` and:

    - ``score``: the log10 probability of the tokens, marginalised over all segmentations into the pieces of ``model``.
      Piece probabilities are first fitted to the training rows with ``passes`` iterations of expectation maximisation,
      using ``model`` as a prior worth ``prior_weight`` observations. With zero passes, ``model`` is used unchanged.
    - ``base_score``: the log10 probability under a baseline word-level unigram model with add-one smoothing.
    - ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens`` (total tokens in the training rows).

    Null and blank texts have only the end-of-text token. Every row is counted and scored separately, including
    duplicates and rows with a null id. If there are no training rows, the model is unchanged. Empty input produces
    no rows, and other columns are ignored.
    """
    rows = docs.select(
        F.col("doc_id").cast("bigint"),
        "text",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
    )

    def to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            _build_shard,
            bounded_batches(
                coalesce_batches(batches, shard_bytes * 3 // 4), "text", shard_bytes
            ),
        )

    shards = repartition_small_input(rows).mapInArrow(to_shards, _SHARD_SCHEMA)
    shards = materialize(shards.withColumn("shard", F.monotonically_increasing_id()))
    word_counts = shards.selectExpr(
        "inline(arrays_zip(words, counts)) AS (word, count)"
    )
    vocabulary = repartition_small_input(
        materialize(word_counts.groupBy("word").agg(F.sum("count").alias("count")))
    )

    train_vocabulary = vocabulary.filter("count > 0")
    num_end_tokens = shards.agg(F.sum("training_docs")).first()[0] or 0
    num_words, num_distinct_words = train_vocabulary.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    num_tokens = num_words + num_end_tokens
    vocab_size = num_distinct_words + bool(num_end_tokens)

    fitted_model = model
    for _ in range(passes):
        counts = _expected_piece_counts(train_vocabulary, fitted_model)
        counts[-1] = num_end_tokens
        fitted_model = model.updated(counts, prior_weight)

    base_score = (
        F.col("log_counts")
        + math.log1p(num_end_tokens)
        - F.col("n_tokens") * math.log1p(num_tokens + vocab_size)
    )
    totals = _aggregate_document_scores(
        shards, _with_log_prob(vocabulary, fitted_model)
    )
    return totals.withColumn("n_tokens", F.col("n_words") + 1).select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known_words") + min(num_end_tokens, 1)).alias("n_known"),
        F.lit(num_tokens).cast("bigint").alias("train_tokens"),
        (base_score / math.log(10)).alias("base_score"),
        ((F.col("log_prob") + float(fitted_model.log_probs[-1])) / math.log(10)).alias(
            "score"
        ),
    )


def _build_shard(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Pack ``batch`` into one row with its encoded documents, word dictionary and per-word training counts."""
    words, offsets = split_words(batch["text"], NOT_SPACE)
    words, indices = dictionary_encode_words(words)
    is_training = ~batch["held_out"].to_numpy(zero_copy_only=False)
    counts = np.bincount(
        indices[np.repeat(is_training, np.diff(offsets))], minlength=len(words)
    )

    def wrap_in_list(values: pa.Array | np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays([0, len(values)], values)

    return pa.record_batch(
        {
            "doc_ids": wrap_in_list(batch["doc_id"]),
            "held_out": wrap_in_list(batch["held_out"]),
            "bounds": wrap_in_list(offsets),
            "places": [_compress_indices(indices)],
            "words": wrap_in_list(words.cast(pa.binary())),
            "counts": wrap_in_list(counts),
            "training_docs": [int(is_training.sum())],
        }
    )


def _compress_indices(places: np.ndarray) -> bytes:
    """Compress 32-bit integers, byte-shuffling them first because the high-order bytes are mostly zero."""
    return zstandard.compress(
        places.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_indices(compressed: bytes) -> np.ndarray:
    return np.frombuffer(
        np.frombuffer(zstandard.decompress(compressed), np.uint8)
        .reshape(4, -1)
        .T.tobytes(),
        "<i4",
    )


def _expected_piece_counts(vocabulary: DataFrame, model: PieceModel) -> np.ndarray:
    """Run one E-step over the vocabulary. At most one row per piece is collected to the driver."""

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(model.log_probs))
        for batch in bounded_batches(batches, "word", _LATTICE_BYTES):
            piece_counts += Lattice(model, batch["word"]).expected_counts(
                batch["count"].to_numpy()
            )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts != 0],
            }
        )

    partial_counts = vocabulary.mapInArrow(count_pieces, "piece bigint, uses double")
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(len(model.log_probs))
    counts[totals["piece"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def _with_log_prob(vocabulary: DataFrame, model: PieceModel) -> DataFrame:
    def score_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "word", _LATTICE_BYTES):
            yield batch.append_column(
                "log_prob", pa.array(Lattice(model, batch["word"]).log_marginals())
            )

    return vocabulary.mapInArrow(
        score_words, "word binary, count bigint, log_prob double"
    )


def _aggregate_document_scores(shards: DataFrame, scored_words: DataFrame) -> DataFrame:
    """Join word statistics back to each shard and sum them per document."""

    def sum_per_document(shard_rows: pa.Table, shard_stats: pa.Table) -> pa.Table:
        doc_ids, held_out, offsets = (
            shard_rows[name][0].values for name in ("doc_ids", "held_out", "bounds")
        )
        offsets, indices = offsets.to_numpy(), _decompress_indices(
            shard_rows["places"][0].as_py()
        )
        shard_stats = shard_stats.sort_by("place")
        counts = shard_stats["count"].to_numpy()
        per_word = {
            "known_words": np.minimum(counts, 1),
            "log_counts": np.log1p(counts),
            "log_prob": shard_stats["log_prob"].to_numpy(),
        }
        totals = {
            name: segment_sums(values[indices], offsets)
            for name, values in per_word.items()
        }
        return pa.table(
            {
                "doc_id": doc_ids,
                "held_out": held_out,
                "n_words": np.diff(offsets),
                **totals,
            }
        )

    shard_words = shards.selectExpr(
        "shard AS wanted_by", "posexplode(words) AS (place, word)"
    )
    word_stats = shard_words.join(scored_words, "word").drop("word")
    documents = shards.select("shard", "doc_ids", "held_out", "bounds", "places")
    return (
        documents.groupBy("shard")
        .cogroup(word_stats.groupBy("wanted_by"))
        .applyInArrow(sum_per_document, _SCORE_SCHEMA)
    )
