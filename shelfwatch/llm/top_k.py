"""Exact top-k inner product search using the no-random-access (NRA) algorithm.

See Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware" (2003). Queries and candidates are
partitioned into blocks with a bounded number of components. One task searches each pair of blocks, so nothing is
broadcast. A task processes its candidates in runs, sorting each run into one list per dimension by descending
magnitude and scanning all lists from the top. The components scanned so far and the magnitudes at the current depth
give lower and upper bounds on each score. A query terminates once no candidate outside its top k has an upper bound
that reaches the k-th best lower bound. Exact scores are computed only for the top k.

Sparse or peaked vectors terminate early. Dense vectors with uniform magnitudes require scanning most of each list.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import tee

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

# Small enough that the score bounds fit in CPU cache and candidates can be pruned early for the whole batch.
_QUERY_BATCH_SIZE = 32
# Blocks are large because each vector is shuffled once per block on the other side. Runs are smaller because
# every scan step is cached for later query batches.
_BLOCK_COMPONENTS = 4_000_000
_RUN_COMPONENTS = 640_000
_TASKS_PER_CORE = 4


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null and non-finite components become null."""

    def quantize_component(value: Column) -> Column:
        double_value = value.cast("double")
        return F.when(F.abs(double_value) < math.inf, F.floor(double_value * scale))

    return F.transform(vector, quantize_component)


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = 100_000
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product as ``query_id, rank, vec_id, score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties are broken by ascending
    id. Candidates with the query's own id are excluded, and a query with fewer than ``k`` candidates returns them
    all. Rows with a null id, vector or component are dropped. Shorter vectors, including empty ones, are
    zero-padded. Rows are deduplicated, and a query id with several vectors uses the lexicographically largest.
    Empty input produces no rows. The job fails if a top-k score overflows 64 bits.

    Each task holds up to about ``block_rows`` rows of each input, or fewer if the vectors are long or ``k`` is large.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    block_counts = _choose_block_counts(queries, candidates, k, block_rows)

    def group_by_block_pair(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        block_id = F.pmod(F.hash("vec_id", "vector"), F.lit(block_counts[block_col]))
        other_block_ids = F.explode(
            F.sequence(F.lit(0), F.lit(block_counts[other_block_col] - 1))
        )
        return df.select(
            "*", block_id.alias(block_col), other_block_ids.alias(other_block_col)
        ).groupBy(*block_counts)

    def search(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return search_block(query_rows, candidate_rows, k)

    queries = queries.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    block_results = (
        group_by_block_pair(queries, "query_block", "candidate_block")
        .cogroup(
            group_by_block_pair(candidates.distinct(), "candidate_block", "query_block")
        )
        .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return block_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` within one block of ``candidates`` as ``query_id, vec_id, score``."""
    results = np.zeros((3, 0), np.int64)
    if len(queries) and len(candidates):
        max_dim = max(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (queries, candidates)
        )
        run_rows = math.ceil(_RUN_COMPONENTS / max(max_dim, _QUERY_BATCH_SIZE))
        candidates = candidates.sort_by("vec_id")
        for start in range(0, len(candidates), run_rows):
            results = _select_top_k(
                np.hstack(
                    [
                        results,
                        *_search_query_batch(
                            queries, candidates.slice(start, run_rows), k
                        ),
                    ]
                ),
                k,
            )
    return pa.table(list(results), ["query_id", "vec_id", "score"])


def scan_sorted_lists(vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Scan each dimension's sorted list, consuming half of the remaining entries per step.

    Each step yields the components scanned so far (0 if unscanned) and an upper bound on the magnitude of each
    unscanned component (0 if scanned).
    """
    num_vectors, num_dims = vectors.shape
    sorted_indices = np.argsort(-np.abs(vectors), axis=0)
    sorted_values = np.take_along_axis(vectors, sorted_indices, axis=0)
    seen_values = np.zeros_like(vectors)
    is_unseen = np.ones(vectors.shape, bool)
    depth = 0
    while depth < num_vectors:
        step = slice(depth, (depth + num_vectors + 1) // 2)
        seen_values[sorted_indices[step], np.arange(num_dims)] = sorted_values[step]
        is_unseen[sorted_indices[step], np.arange(num_dims)] = False
        depth = step.stop
        yield seen_values.copy(), is_unseen * np.abs(
            sorted_values[min(depth, num_vectors - 1)]
        )


def settle(
    query_vectors: np.ndarray,
    eligible: np.ndarray,
    steps: Iterable[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the top-k (query, candidate) indices, consuming only the ``steps`` needed. Ties go to the lower index."""
    num_candidates = eligible.shape[1]
    active_queries = np.arange(len(query_vectors))
    active_candidates = np.arange(num_candidates)
    for seen_values, unseen_bounds in steps:
        # Scale the scores so that the candidate index can be encoded as a unique tiebreaker.
        scaled_queries = query_vectors[active_queries] * num_candidates
        partial_scores = (
            scaled_queries @ seen_values[active_candidates].T - active_candidates
        )
        max_error = np.abs(scaled_queries) @ unseen_bounds[active_candidates].T
        lower_bounds = np.where(eligible, partial_scores - max_error, -math.inf)
        kth_idx = max(len(active_candidates) - k, 0)
        threshold = np.partition(lower_bounds, kth_idx, axis=1)[:, [kth_idx]]
        eligible = eligible & (partial_scores + max_error >= threshold)

        is_done = np.count_nonzero(eligible, axis=1) <= k
        query_idx, candidate_idx = np.nonzero(eligible[is_done])
        yield active_queries[is_done][query_idx], active_candidates[candidate_idx]
        if is_done.all():
            return
        keep_mask = eligible[~is_done].any(axis=0)
        active_queries = active_queries[~is_done]
        active_candidates = active_candidates[keep_mask]
        eligible = eligible[~is_done][:, keep_mask]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.selectExpr(
        "CAST(vec_id AS bigint) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    return typed.filter(
        "vec_id IS NOT NULL AND forall(vector, component -> component IS NOT NULL)"
    )


def _choose_block_counts(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int
) -> dict[str, int]:
    """Choose the fewest blocks that fit in memory, adding more if cores would idle while a task has several runs."""
    (num_queries, query_dim), (num_candidates, candidate_dim) = (
        df.selectExpr("count(*)", "greatest(max(size(vector)), 1)").first()
        for df in (queries, candidates)
    )
    block_rows = min(
        block_rows,
        math.ceil(
            _BLOCK_COMPONENTS / max(query_dim, candidate_dim, min(k, num_candidates))
        ),
    )
    query_blocks = num_queries // block_rows + 1
    target_tasks = (
        _TASKS_PER_CORE * queries.sparkSession.sparkContext.defaultParallelism
    )
    parallel_blocks = min(
        target_tasks // query_blocks, num_candidates * candidate_dim // _RUN_COMPONENTS
    )
    return {
        "query_block": query_blocks,
        "candidate_block": max(num_candidates // block_rows, parallel_blocks) + 1,
    }


def _search_query_batch(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[np.ndarray]:
    """Yield arrays with a (query id, candidate id, score) column per top-k hit. ``candidates`` must be sorted by id."""
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    stacked = _to_exact_matrix(
        pa.concat_arrays(queries["vector"].chunks + candidates["vector"].chunks)
    )
    query_vectors, candidate_vectors = np.split(stacked, [len(query_ids)])
    batches = np.array_split(
        np.arange(len(query_vectors)), math.ceil(len(query_vectors) / _QUERY_BATCH_SIZE)
    )
    for batch, steps in zip(
        batches, tee(scan_sorted_lists(candidate_vectors), len(batches)), strict=True
    ):
        for query_idx, candidate_idx in settle(
            query_vectors[batch], query_ids[batch, None] != candidate_ids, steps, k
        ):
            scores = (
                (query_vectors[batch[query_idx]] * candidate_vectors[candidate_idx])
                .sum(axis=1)
                .astype(np.int64)
            )
            yield np.stack(
                [query_ids[batch[query_idx]], candidate_ids[candidate_idx], scores]
            )


def _select_top_k(results: np.ndarray, k: int) -> np.ndarray:
    """Keep the ``k`` highest-scoring (query id, candidate id, score) columns for each query."""
    query_ids, candidate_ids, scores = results
    ranked = results[:, np.lexsort((candidate_ids, ~scores, query_ids))]
    return ranked[
        :, np.arange(len(candidate_ids)) - np.searchsorted(ranked[0], ranked[0]) < k
    ]


def _to_exact_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack vectors as zero-padded rows, using doubles if all score bounds stay exact and Python ints otherwise."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    doubles = matrix.astype(np.float64)
    return (
        doubles
        if np.abs(doubles).max(initial=0) ** 2 * matrix.size < 2**52
        else matrix.astype(object)
    )
