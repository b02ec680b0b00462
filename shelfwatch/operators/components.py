"""Connected components for arbitrary graphs.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The iteration count is logarithmic in the longest path, and the edge count never increases.
Before each iteration, every task also contracts the components within its partition to speed up convergence.
"""

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.groups import skew_safe_join, with_group_aggregates
from shelfwatch.sources.scratch import materialize

# Maximum number of Arrow batches (10,000 edges each by default) that a task buffers in memory.
_MAX_BUFFERED_BATCHES = 200
_EDGES_PER_TASK = 1_000_000


def build_edges_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one edge ``(a, b)`` per row, from its id to the minimum id among rows with the same ``keys``."""
    return with_group_aggregates(
        df, keys, spread_by=["id"], hub=F.min("id")
    ).selectExpr("id AS a", "hub AS b")


def with_connected_component(
    df: DataFrame,
    input_edges: DataFrame,
    output_col: str,
    edge_count: int | None = None,
) -> DataFrame:
    """Add ``output_col`` with the minimum id in each row's connected component. ``id`` must be unique.

    If ``edge_count`` is given, edges are coalesced into fuller partitions so that each task can contract more of them.
    """

    def contract_edges(edges: DataFrame) -> DataFrame:
        coalesced = (
            edges
            if edge_count is None
            else edges.coalesce(edge_count // _EDGES_PER_TASK + 1)
        )
        return materialize(_contract_local_components(coalesced))

    edges = contract_edges(_canonicalize_edges(input_edges))
    while not _is_star_forest(edges):
        edges = contract_edges(_small_star(_large_star(edges)))
    roots = edges.selectExpr("a AS id", f"b AS {output_col}")
    return df.join(roots, "id", "left").withColumn(
        output_col, F.coalesce(output_col, "id")
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from the higher id ``a`` to the lower id ``b``, and deduplicate."""
    return (
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to its minimum neighbour, if that is lower than the node itself."""
    min_neighbours = edges.groupBy(F.col("a").alias("node")).agg(
        F.min("b").alias("lowest")
    )
    edges_with_min = skew_safe_join(
        edges.withColumnRenamed("b", "node"), min_neighbours, ["node"], spread_by=["a"]
    )
    return _canonicalize_edges(
        edges_with_min.selectExpr("a", "coalesce(lowest, node) AS b")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    edges_with_min = with_group_aggregates(
        edges, ["a"], spread_by=["b"], lowest=F.min("b")
    )
    return _canonicalize_edges(
        edges_with_min.selectExpr("if(b = lowest, a, b) AS a", "lowest AS b")
    )


def _contract_local_components(edges: DataFrame) -> DataFrame:
    """Rewrite each partition's edges to point directly to the minimum node of their local component."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Run union-find per chunk. Nested so that it is pickled by value and executors don't need the package."""
        while chunk := list(islice(batches, _MAX_BUFFERED_BATCHES)):
            edge_table = pa.Table.from_batches(chunk)
            nodes, node_indices = np.unique(
                np.concatenate([edge_table["a"], edge_table["b"]]), return_inverse=True
            )
            a, b = np.split(node_indices, 2)
            root = np.arange(len(nodes))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root[root] != root).any():
                    root = root[root]
            is_non_root = nodes[root] != nodes
            yield pa.record_batch(
                {"a": nodes[is_non_root], "b": nodes[root][is_non_root]}
            )

    return edges.mapInArrow(contract_partition, "a bigint, b bigint")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a lower id has degree 1, and so points directly to its root."""
    endpoints = edges.selectExpr("stack(2, a, true, b, false) AS (node, points_down)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(points_down) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )
