"""Queries that run the corpus operators with standard parameters on full tables in a data directory.

The directory contains ``documents``, ``embeddings``, ``pages`` and ``benchmark``, each as ``NAME.parquet``. Queries
that write files use ``output``, which defaults to a session-scoped scratch folder.
"""

import os
import zlib
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.defaults import LOAD_TIME
from shelfwatch.llm.decontamination import benchmark_overlap
from shelfwatch.llm.language_id import predict_language, train_language_model
from shelfwatch.llm.lattice import PieceModel, load_sentencepiece_scores
from shelfwatch.llm.likelihood import score_documents
from shelfwatch.llm.mixing import SourceMixer
from shelfwatch.llm.near_duplicates import find_duplicate_clusters
from shelfwatch.llm.token_store import read_tokens, write_tokens
from shelfwatch.llm.tokenization import EncodingConfig
from shelfwatch.llm.top_k import quantize, top_k
from shelfwatch.llm.url_filter import extract_host_links, classify_urls, create_rules_df
from shelfwatch.llm.warc import read_archives, write_archives
from shelfwatch.operators.groups import skew_safe_join
from shelfwatch.operators.sizes import repartition_small_input
from shelfwatch.sources.scratch import materialize, create_scratch_folder

URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbors by inner product for every 20th embedding, quantized to steps of 1/64."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 64).alias("vector")
    )
    return top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def document_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log probability under a subword model adapted to a 6/7 training split."""
    model = PieceModel.from_scores(
        load_sentencepiece_scores(_tokenizer_path("piece_bpe_32k.model", tokenizer_dir))
    )
    return score_documents(
        read_table(spark, data_dir, "documents"), model, held_out=_is_held_out(folds=7)
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, extra_links: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to the host link graph plus any ``extra_links``."""
    pages = read_table(spark, data_dir, "pages")
    links = (
        extract_host_links(pages)
        if extra_links is None
        else extract_host_links(pages).unionByName(extra_links)
    )
    return classify_urls(pages, create_rules_df(spark, URL_RULES), links)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near-duplicates."""
    return find_duplicate_clusters(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word 10-gram overlap with the benchmark and a digest of the matching item ids."""
    overlap = benchmark_overlap(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def token_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all documents as token ids and return per-document metadata read back from the files."""
    return export_tokens(read_table(spark, data_dir, "documents"), output)


def export_tokens(
    docs: DataFrame, output: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``docs`` as token ids, then read back each one's ``start``, ``n_tokens`` and ``ids_crc32`` checksum."""

    @F.arrow_udf("bigint")
    def checksum(ids: pa.Array) -> pa.Array:
        values = ids.values.to_numpy().astype("<i4", copy=False)
        return pa.array(
            [
                zlib.crc32(values[start:end])
                for start, end in pairwise(ids.offsets.to_numpy())
            ],
            pa.int64(),
        )

    folder = output or create_scratch_folder(docs.sparkSession)
    encoding = EncodingConfig.from_file(
        _tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=2, word_by_word=True
    )
    write_tokens(docs, folder, encoding)
    return (
        read_tokens(docs.sparkSession, folder)
        .withColumn("ids_crc32", checksum("ids"))
        .drop("ids")
    )


def page_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC and read back their payload metadata, resolving revisits to the original response."""
    folder = output or create_scratch_folder(spark)
    write_archives(read_table(spark, data_dir, "pages"), folder, captured=LOAD_TIME)
    payload_cols = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = materialize(
        read_archives(spark, folder).withColumns(payload_cols).drop("payload", "url")
    )

    responses = records.filter("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id", "page_id AS refers_to", *payload_cols
    ).distinct()
    revisits = records.filter("record_type = 'revisit'").selectExpr(
        "page_id", "record_type", "refers_to AS record_id"
    )
    resolved = skew_safe_join(revisits, originals, ["record_id"], spread_by=["page_id"])
    pages = responses.drop("refers_to").unionByName(resolved, allowMissingColumns=True)
    return pages.select("page_id", *payload_cols, "record_type", "refers_to")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _is_held_out(folds=4)
    )
    model = train_language_model(docs.filter("NOT held_out"))
    predictions = repartition_small_input(docs).withColumn(
        "found", predict_language(F.col("text"), model)
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score", "found.accepted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix, including repeats."""
    mixer = SourceMixer(read_table(spark, data_dir, "documents"))
    return mixer.decisions(standard_mix(mixer)).withColumn(
        "taken", F.col("size") * F.col("copies")
    )


def standard_mix(mixer: SourceMixer) -> DataFrame:
    """Plan a mix with source weights cycling 3, 1, 2, a budget of 150% of all words and at most two epochs each."""
    return mixer.plan(
        mixer.repeating_weights((3, 1, 2)), total_share=1.5, max_repeats=2
    )


def _is_held_out(folds: int) -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string")) % folds)
        .eqNullSafe(2)
        .alias("held_out")
    )


def _tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"Pass the folder that holds {filename}, or name it in the environment variable TOKENIZER_DIR."
        )
    return str(Path(tokenizer_dir, filename))
