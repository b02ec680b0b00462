"""ORC storage for tokenized documents, supporting bulk scans and lookups by document id.

``FOLDER/documents`` has one file per shard, range-partitioned and sorted by document id. ORC stores the token ids
with integer run-length encoding and bit packing. Stripes can be read in parallel, and row indexes and Bloom filters
let id lookups skip non-matching files, stripes and row groups. ``FOLDER/shards`` records each shard's offset in the
global token stream. It is written last, so it also serves as a completion marker.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.llm.batches import bounded_batches, set_default_arrow_batch_size
from shelfwatch.llm.tokenization import Encoder, EncodingConfig
from shelfwatch.llm.words import counts_to_offsets
from shelfwatch.operators.groups import skew_safe_join

_ENCODED_SCHEMA = (
    "doc_id bigint, start_in_shard bigint, n_tokens bigint, ids array<int>"
)
_BATCH_BYTES = 3 << 20


@dataclass(frozen=True)
class TokenStoreLayout:
    """File layout settings: target text bytes per shard, stripe size, row index stride and Bloom filter FPP."""

    shard_text_bytes: int = 256 << 20
    stripe_bytes: int = 16 << 20
    index_rows: int = 1_000
    bloom_false_positives: float = 0.01

    def orc_options(self) -> dict[str, object]:
        return {
            "compression": "zstd",
            # Bit-pack each run of integers at its minimum width instead of aligning to bytes.
            "orc.encoding.strategy": "COMPRESSION",
            "orc.stripe.size": self.stripe_bytes,
            "orc.row.index.stride": self.index_rows,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
            # Rows are whole documents, so the writer must buffer fewer of them than usual.
            "orc.rows.between.memory.checks": 100,
        }


def write_tokens(
    docs: DataFrame,
    folder: str,
    encoding: EncodingConfig,
    layout: TokenStoreLayout = TokenStoreLayout(),
) -> None:
    """Tokenize each row's full ``text`` and write the ids to ``folder``, which must not already contain a store.

    Null text is treated as empty and produces only the end id. Rows are not deduplicated. Null document ids sort
    first, and rows with the same id are ordered by text hash. Empty input produces an empty store.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    set_default_arrow_batch_size(spark)
    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_shards = max(
        text_bytes // layout.shard_text_bytes + 1, spark.sparkContext.defaultParallelism
    )
    # The source partition id is only a tiebreaker, so that identical rows can be split across shards.
    keyed = texts.withColumns(
        {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    partitioned = keyed.repartitionByRange(num_shards, "doc_id", "text_hash", "origin")

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, token_offset = Encoder(encoding), 0
        for batch in bounded_batches(batches, "text", _BATCH_BYTES):
            ids = encoder.encode(batch["text"])
            counts = ids.value_lengths().cast(pa.int64())
            starts = token_offset + counts_to_offsets(counts.to_numpy())
            token_offset = starts[-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "start_in_shard": starts[:-1],
                    "n_tokens": counts,
                    "ids": ids,
                }
            )

    encoded = (
        partitioned.sortWithinPartitions("doc_id", "text_hash")
        .select(*texts.columns)
        .mapInArrow(encode_partition, _ENCODED_SCHEMA)
    )
    encoded.withColumn("shard", F.spark_partition_id()).write.options(
        **layout.orc_options()
    ).orc(f"{folder}/documents")

    shard_sizes = (
        _read_encoded_documents(spark, folder)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.orc(
        f"{folder}/shards"
    )


def read_tokens(
    spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read the stored documents as ``doc_id, start, n_tokens, ids``, optionally filtered to ``doc_ids``.

    ``start`` is the document's global token offset. Filters on ``doc_id`` are pushed down to the ORC indexes.
    """
    docs = _read_encoded_documents(spark, folder)
    if doc_ids is not None:
        docs = docs.filter(F.col("doc_id").isin(*doc_ids))
    shards = spark.read.schema("shard int, shard_start bigint").orc(f"{folder}/shards")
    joined = skew_safe_join(docs, shards, ["shard"], spread_by=["start_in_shard"])
    return joined.selectExpr(
        "doc_id", "shard_start + start_in_shard AS start", "n_tokens", "ids"
    )


def _read_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_ENCODED_SCHEMA}, shard int").orc(f"{folder}/documents")
