"""Tests for top-k search against a brute-force reference that scores every pair."""

import math
import random
import tracemalloc
from operator import mul

import numpy as np
import pyarrow as pa
import pytest

from shelfwatch.llm.top_k import (
    quantize,
    scan_sorted_lists,
    search_block,
    settle,
    top_k,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import table

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query_vector in queries:
        scores = [
            (-sum(map(mul, query_vector, vector)), id_)
            for id_, vector in candidates
            if id_ != query_id
        ]
        yield from (
            (query_id, rank, id_, -score)
            for rank, (score, id_) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize(
    ("magnitude", "k", "block_rows"),
    [(1, 7, 25), (40, 5, 1_000), (10**9, 3, 90), (3, 500, 90)],
)
def test_search_is_exact_with_ties_nulls_and_duplicates(
    spark, magnitude, k, block_rows
):
    rng = random.Random(1)
    vectors = [
        [rng.randint(-magnitude, magnitude) for _ in range(rng.choice([0, 3, 8, 8, 8]))]
        for _ in range(120)
    ]
    rows = list(
        zip(rng.sample(range(-50, 500), 180), vectors + [[1] * 8] * 60, strict=True)
    )
    edge_cases = [(None, [9] * 8), (600, None), (601, [9, None]), *rows[:9]]
    result_df = top_k(
        table(spark, VECTORS_SCHEMA, rows[:9] + rows[9::3] + edge_cases),
        table(spark, VECTORS_SCHEMA, rows + edge_cases),
        k,
        block_rows,
    )
    assert_same_rows(result_df, brute_force_top_k(rows[:9] + rows[9::3], rows, k))


def test_merges_top_k_across_runs_and_blocks_with_ties(spark, monkeypatch):
    monkeypatch.setattr("shelfwatch.llm.top_k._BLOCK_COMPONENTS", 400)
    monkeypatch.setattr("shelfwatch.llm.top_k._RUN_COMPONENTS", 200)
    rng = random.Random(23)
    rows = [
        (id_, [rng.randint(-2, 2) for _ in range(4)])
        for id_ in rng.sample(range(-200, 200), 300)
    ]
    result_df = top_k(
        table(spark, VECTORS_SCHEMA, rows[::2]), table(spark, VECTORS_SCHEMA, rows), k=5
    )
    assert_same_rows(result_df, brute_force_top_k(rows[::2], rows, 5))


def test_high_dimensional_search_uses_bounded_memory():
    vectors = np.random.default_rng(24).integers(-64, 64, (2_000, 2_000))
    candidates = pa.table({"vec_id": np.arange(len(vectors)), "vector": list(vectors)})
    tracemalloc.start()
    actual = search_block(candidates.slice(0, 64), candidates, k=1)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    scores = vectors[:64].astype(float) @ vectors.T
    np.fill_diagonal(scores, -math.inf)
    assert actual["vec_id"].to_pylist() == scores.argmax(axis=1).tolist()
    assert peak_bytes < 200 << 20


def test_scan_terminates_early_with_dominant_candidate():
    vectors = np.random.default_rng(2).integers(-3, 4, (1_000, 6)).astype(float)
    vectors[17] = -100
    scan_steps = scan_sorted_lists(vectors)
    actual = list(settle(-np.ones((1, 6)), np.ones((1, 1_000), bool), scan_steps, k=1))
    assert [top_indices.tolist() for _, top_indices in actual] == [[17]]
    assert len(list(scan_steps)) > 5


def test_returns_no_rows_without_candidate_pairs(spark):
    empty_df = table(spark, VECTORS_SCHEMA, [])
    single_row_df = table(spark, VECTORS_SCHEMA, [(1, [1])])
    assert not any(
        top_k(*inputs, k=2).collect()
        for inputs in [
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        ]
    )


def test_quantize_floors_components_and_nulls_non_finite_values(spark):
    df = table(
        spark,
        "vector array<float>",
        [([0.5, -0.01, math.nan, -math.inf, None],), (None,)],
    )
    assert df.select(quantize("vector", 64)).collect() == [
        ([32, -1, None, None, None],),
        (None,),
    ]
