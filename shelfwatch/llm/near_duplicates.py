"""Near-duplicate document clustering with Order MinHash, verified by banded alignment.

Exact duplicates are removed first. Texts that share a sketch form a bucket, and buckets with the same minimum id are
merged into a cell to limit how often each text is replicated. Cells are verified in bounded-size tiles. Candidate
pairs are never shuffled and buckets are never capped, so the clusters do not depend on the tile size.

A cell too large for one tile takes two passes. The first assigns each text to two random tiles, which connects a
large group of near duplicates at linear cost. If multiple clusters remain, their texts are re-bucketed by triples of
rare words, which preserves every match but separates texts that only share a passage. In the new cells, texts
outside the largest cluster are compared with all others, block by block. Only this last step is quadratic, and only
in the number of texts that fall just short of the similarity threshold.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.batches import bounded_batches, set_default_arrow_batch_size
from shelfwatch.llm.order_minhash import (
    OrderMinHash,
    ComparisonTile,
    hash_word_occurrences,
)
from shelfwatch.llm.words import NOT_SPACE
from shelfwatch.operators.components import with_connected_component
from shelfwatch.operators.groups import skew_safe_join
from shelfwatch.operators.sizes import repartition_small_input
from shelfwatch.sources.scratch import materialize

BLOCK_WORDS = 1_000_000
# Longer words count as multiple words, so a block's size in bytes is also bounded.
_LONG_WORD_BYTES = 16
_SKETCH_BYTES = 1 << 19
_FREQUENCY_SLOTS = 1 << 18


def find_duplicate_clusters(
    docs: DataFrame,
    minhash: OrderMinHash = OrderMinHash(),
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``class_id``, the minimum id in its connected component.

    Full texts are compared, and each task holds about two blocks of ``block_words`` at a time. Identical texts always
    match, and null, empty and blank texts are treated as identical. Rows with the same id form one document with the
    matches of all their texts. Rows with a null id are excluded. Empty input produces no rows, and other columns are
    ignored.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    text = F.when(F.col("text").rlike(NOT_SPACE.decode()), F.col("text")).otherwise("")
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("id"), text.alias("text")
    ).filter("id IS NOT NULL")
    rows = rows.withColumn("digest", F.unhex(F.substring(F.sha2("text", 256), 1, 32)))

    texts = materialize(_sketch_distinct_texts(rows, minhash)).withColumn(
        "class_id", F.col("id")
    )
    nodes = texts.select("id", "digest")
    bucketed = _assign_buckets(
        texts,
        texts.select("id", "class_id", F.explode("sketches").alias("sketch")),
        "sketch",
    )
    candidates = materialize(
        rows.join(bucketed, nodes.columns).dropDuplicates(nodes.columns)
    )
    block_counts = (
        _explode_buckets(candidates)
        .groupBy("cell")
        .agg(F.ceil(F.sum("weight") / block_words).alias("blocks"))
    )
    large_cells = materialize(block_counts.filter("blocks > 1"))

    edges = _verify_candidate_pairs(
        _assign_random_tiles(_explode_buckets(candidates), large_cells), minhash
    )
    clusters = with_connected_component(nodes, edges, "class_id", edges.count())
    if (
        not large_cells.isEmpty()
        and not (
            unresolved := _get_unresolved_texts(candidates, large_cells, clusters)
        ).isEmpty()
    ):
        bucketed = materialize(
            _assign_buckets(
                unresolved, _compute_signatures(unresolved, minhash), "signature"
            )
        )
        edges = edges.union(
            _verify_candidate_pairs(
                _assign_remaining_tiles(_explode_buckets(bucketed), block_words),
                minhash,
            )
        )
        clusters = with_connected_component(nodes, edges, "class_id", edges.count())

    doc_digests = materialize(rows.select(F.col("id").alias("doc_id"), "digest"))
    doc_clusters = skew_safe_join(
        doc_digests, clusters.drop("id"), ["digest"], spread_by=["doc_id"]
    )
    return _merge_clusters_by_document(
        materialize(doc_clusters.select("doc_id", "class_id").distinct())
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep only the document with the minimum id in each cluster, preserving all columns.

    If multiple rows share that id, the one with the lowest text hash is kept. Rows with a null id are always kept.
    """
    canonical_ids = find_duplicate_clusters(docs, minhash).filter("doc_id = class_id")
    rows = docs.select(
        "doc_id", F.xxhash64("text").alias("tie_break"), F.struct("*").alias("row")
    )
    deduplicated = (
        rows.join(canonical_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min_by("row", "tie_break").alias("row"))
    )
    return deduplicated.select("row.*").union(docs.filter(F.col("doc_id").isNull()))


def _sketch_distinct_texts(df: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Return one row per distinct text with its minimum id, sketches and ``weight`` (its contribution to tile size)."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "text", _SKETCH_BYTES):
            lengths, sketches = minhash.sketch(batch["text"])
            sketch_lists = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * minhash.sketches, sketches.ravel()
            )
            byte_weights = (
                pc.binary_length(batch["text"]).to_numpy() // _LONG_WORD_BYTES
            )
            columns = {
                "weight": np.maximum(lengths, byte_weights) + minhash.sketches,
                "sketches": sketch_lists,
            }
            yield pa.record_batch(
                {"id": batch["id"], "digest": batch["digest"], **columns}
            )

    sketched = repartition_small_input(df).mapInArrow(
        sketch_batches,
        "id bigint, digest binary, weight bigint, sketches array<bigint>",
    )
    return sketched.groupBy("digest").agg(
        *(F.min(name).alias(name) for name in ("id", "weight", "sketches"))
    )


def _assign_buckets(texts: DataFrame, entries: DataFrame, key: str) -> DataFrame:
    """Keep texts whose ``entries`` share a ``key`` with another cluster, adding ``cells`` (at most one per entry)."""
    buckets = entries.groupBy(key).agg(
        F.min("class_id").alias("cell"), F.max("class_id").alias("last")
    )
    collisions = skew_safe_join(
        entries,
        buckets.filter("cell != last").drop("last"),
        [key],
        spread_by=["id"],
        how="inner",
    )
    return texts.join(
        collisions.groupBy("id").agg(F.collect_set("cell").alias("cells")), "id"
    )


def _explode_buckets(bucketed: DataFrame) -> DataFrame:
    return bucketed.withColumn("cell", F.explode("cells")).drop("cells")


def _get_unresolved_texts(
    candidates: DataFrame, large_cells: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return the distinct texts in large cells that still span multiple clusters, with their current ``class_id``."""
    members = _explode_buckets(candidates.select("id", "digest", "cells"))
    members = materialize(
        skew_safe_join(members, large_cells, ["cell"], ["digest"], "inner").join(
            clusters, ["id", "digest"]
        )
    )
    unresolved_cells = (
        members.groupBy("cell")
        .agg(F.expr("min(class_id) != max(class_id) AS mixed"))
        .filter("mixed")
    )
    unresolved = (
        skew_safe_join(members, unresolved_cells, ["cell"], ["digest"], "inner")
        .select(*clusters.columns)
        .distinct()
    )
    return repartition_small_input(
        materialize(
            candidates.drop("class_id", "cells").join(unresolved, ["id", "digest"])
        )
    )


def _compute_signatures(texts: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Return one row per text and ``signature``. Word frequencies are counted in a fixed-size table indexed by hash."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_FREQUENCY_SLOTS, np.int64)
        for batch in bounded_batches(batches, "text", _SKETCH_BYTES):
            np.add.at(
                counts,
                hash_word_occurrences(batch["text"])[0] % np.uint64(_FREQUENCY_SLOTS),
                1,
            )
        yield pa.record_batch(
            {"slot": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    def generate_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "text", _SKETCH_BYTES):
            signatures, text_indices = minhash.signatures(batch["text"], frequencies)
            yield batch.select(["id", "class_id"]).take(text_indices).append_column(
                "signature", pa.array(signatures)
            )

    partial_counts = texts.select("text").mapInArrow(
        count_words, "slot bigint, count bigint"
    )
    totals = partial_counts.groupBy("slot").agg(F.sum("count").alias("count")).toArrow()
    frequencies = np.zeros(_FREQUENCY_SLOTS, np.int64)
    frequencies[totals["slot"].to_numpy()] = totals["count"].to_numpy()
    text_signatures = texts.select("id", "class_id", "text").mapInArrow(
        generate_signatures, "id bigint, class_id bigint, signature bigint"
    )
    return materialize(text_signatures)


def _hash_to_block(count: Column, draw: int = 0) -> Column:
    return F.pmod(F.xxhash64("digest", F.lit(draw)), count)


def _assign_random_tiles(members: DataFrame, large_cells: DataFrame) -> DataFrame:
    """Assign each small cell to one tile, and hash-partition large cells twice so that their tiles overlap."""
    random_tiles = [
        F.array(F.lit(seed), _hash_to_block(F.col("blocks"), seed)) for seed in (0, 1)
    ]
    tiles = F.when(F.col("blocks").isNull(), F.array(F.array(F.lit(0)))).otherwise(
        F.array(*random_tiles)
    )
    with_block_counts = skew_safe_join(
        members, large_cells, ["cell"], spread_by=["digest"]
    )
    return with_block_counts.withColumn("class_id", F.col("id")).withColumn(
        "tile", F.explode(tiles)
    )


def _assign_remaining_tiles(members: DataFrame, block_words: int) -> DataFrame:
    """Assign a tile to each pair of blocks in a cell, skipping pairs that are entirely within its largest cluster."""
    weights = members.groupBy("cell", "class_id").agg(F.sum("weight").alias("weight"))
    cells = weights.groupBy("cell").agg(
        F.max(F.struct("weight", "class_id"))["class_id"].alias("main_class"),
        F.ceil(F.max("weight") / block_words).alias("main_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_words).alias("other_blocks"),
    )
    in_main = F.col("class_id") == F.col("main_class")
    main_blocks = F.col("main_blocks")
    other_blocks = F.col("other_blocks")
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(in_main, other_blocks).otherwise(other_blocks + main_blocks) - 1,
    )
    return (
        skew_safe_join(
            members,
            materialize(cells.filter(other_blocks > 0)),
            ["cell"],
            spread_by=["digest"],
            how="inner",
        )
        .withColumn(
            "block",
            F.when(in_main, other_blocks + _hash_to_block(main_blocks)).otherwise(
                _hash_to_block(other_blocks)
            ),
        )
        .withColumn("partner", F.explode(paired_blocks))
        .withColumn("tile", F.sort_array(F.array("block", "partner")))
    )


def _verify_candidate_pairs(tiled: DataFrame, minhash: OrderMinHash) -> DataFrame:
    def verify_tile(rows: pa.Table) -> pa.Table:
        pairs = np.array(list(ComparisonTile(rows, minhash).links()), np.int64).reshape(
            -1, 2
        )
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    tiles = tiled.select("cell", "tile", "class_id", "sketches", "text").groupBy(
        "cell", "tile"
    )
    return materialize(tiles.applyInArrow(verify_tile, "a bigint, b bigint"))


def _merge_clusters_by_document(doc_clusters: DataFrame) -> DataFrame:
    """Merge clusters that share a ``doc_id``, which can happen when a document has multiple texts."""
    min_cluster_ids = doc_clusters.groupBy("doc_id").agg(
        F.min("class_id").alias("id"), F.count("*").alias("classes")
    )
    if min_cluster_ids.filter("classes > 1").isEmpty():
        return doc_clusters
    edges = doc_clusters.join(min_cluster_ids, "doc_id").selectExpr(
        "class_id AS a", "id AS b"
    )
    merged = with_connected_component(
        min_cluster_ids.select("id").distinct(), edges, "class_id"
    )
    return skew_safe_join(min_cluster_ids, merged, ["id"], spread_by=["doc_id"]).select(
        "doc_id", "class_id"
    )
