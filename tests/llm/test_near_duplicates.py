"""Tests for near-duplicate clustering, checked against brute-force pairwise edit distance."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfwatch.llm.alignment import is_within_edit_distance
from shelfwatch.llm.near_duplicates import drop_near_duplicates, find_duplicate_clusters
from shelfwatch.llm.order_minhash import (
    OrderMinHash,
    ComparisonTile,
    hash_word_occurrences,
)
from tests.brute_force import connected_components
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    reference_tokenize,
    random_words,
)

METHOD = OrderMinHash()


def edit_distance(first, second):
    second, indices = np.array(second), np.arange(len(second) + 1)
    row = indices
    for i, word in enumerate(first, 1):
        row = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (second != word)))
        row = np.minimum.accumulate(row - indices) + indices
    return int(row[-1])


def compute_sketches(word_lists):
    return METHOD.sketch(pa.array(map(" ".join, word_lists)))[1]


def are_similar(first, second):
    return 5 * edit_distance(first, second) <= max(len(first), len(second))


def test_banded_edit_distance_matches_full_matrix():
    rng = random.Random(5)
    for _ in range(150):
        first = random_words(
            rng, rng.choice([1, 2, 20, 300, 700]), vocabulary=rng.choice([2, 50])
        )
        shift = rng.choice([0, 0, 3, 90])
        second = apply_random_edits(
            rng,
            first[shift:] + first[: rng.choice([0, shift])],
            rng.choice([0, 1, 10, 80]),
        ) or ["x"]
        distance = edit_distance(first, second)
        first = np.array(first)
        second = np.array(second)
        assert is_within_edit_distance(
            first, second, distance
        ) and not is_within_edit_distance(first, second, distance - 1)
    assert is_within_edit_distance(
        np.arange(0), np.arange(2), 2
    ) and is_within_edit_distance(np.arange(0), np.arange(0), 0)


def test_sketches_depend_on_word_order_and_repetition_but_not_batch():
    rng = random.Random(6)
    first = random_words(rng, 500)
    second = random_words(rng, 500)
    original, swapped, repeated_2x, repeated_10x = compute_sketches(
        [first + second, second + first, first * 2, first * 10]
    )
    assert 0.2 < (original == swapped).mean() < 0.8
    assert (repeated_2x == repeated_10x).mean() < 0.3
    assert (compute_sketches([["x"], [], first * 10])[2] == repeated_10x).all()


def compute_signature_sets(minhash, word_lists):
    texts = pa.array(map(" ".join, word_lists))
    frequencies = np.bincount(
        (hash_word_occurrences(texts)[0] % np.uint64(1 << 16)).astype(int),
        minlength=1 << 16,
    )
    signatures, text_indices = minhash.signatures(texts, frequencies)
    return [set(signatures[text_indices == i].tolist()) for i in range(len(texts))]


@pytest.mark.parametrize("similarity", [0.5, 0.8, 1.0])
def test_texts_at_similarity_threshold_always_share_a_signature(similarity):
    rng = random.Random(21)
    minhash = OrderMinHash(similarity)
    texts = []
    for length in [*range(1, 130), 159, 160, 161, 320, 700]:
        words, num_edits = random_words(rng, length, rng.choice([3, 10**6])), int(
            minhash.allowed_edits(np.array(length))
        )
        edit_positions = set(rng.sample(range(length), num_edits))
        texts += [
            words,
            [
                word
                for position, word in enumerate(words)
                if position not in edit_positions
            ],
        ]
        texts += [
            words[::-1],
            [
                f"{length}.{n}" if n in edit_positions else word
                for n, word in enumerate(words[::-1])
            ],
        ]
    signature_sets = compute_signature_sets(minhash, texts)
    assert all(
        first & second
        for first, second in zip(signature_sets[::2], signature_sets[1::2], strict=True)
    )


def test_texts_with_only_a_common_passage_have_disjoint_signatures():
    rng = random.Random(22)
    passage = random_words(rng, 70)
    signature_sets = compute_signature_sets(
        METHOD, [passage + random_words(rng, 30) for _ in range(1_000)]
    )
    assert sum(map(len, signature_sets)) == len(set().union(*signature_sets))


@pytest.mark.parametrize("block_words", [1_000_000, 500])
def test_clusters_match_brute_force_for_edit_chains_variants_and_hot_buckets(
    spark, as_if_large, block_words
):
    rng = random.Random(7)
    edit_chain = [random_words(rng, 80)]
    for _ in range(15):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    original = random_words(rng, 60)
    passage = random_words(rng, 70)
    overlapping_texts = [passage + random_words(rng, 30) for _ in range(50)]
    near_duplicates = [
        apply_random_edits(rng, words, 2) for words in overlapping_texts[:15]
    ]
    boundary_cases = [
        overlapping_texts[20][:80] + random_words(rng, 20),
        overlapping_texts[21][:79] + random_words(rng, 21),
    ]
    texts = [
        *edit_chain,
        *(apply_random_edits(rng, original, 1) for _ in range(40)),
        *overlapping_texts,
        *near_duplicates,
        *boundary_cases,
        *[original] * 9,
    ]
    words_by_id = dict(zip(rng.sample(range(-20, 400), len(texts)), texts, strict=True))
    candidate_pairs = (
        pair
        for pair in combinations(words_by_id, 2)
        if len(set(words_by_id[pair[0]]) & set(words_by_id[pair[1]])) > 30
    )
    expected = connected_components(
        words_by_id,
        [
            (a, b)
            for a, b in candidate_pairs
            if are_similar(words_by_id[a], words_by_id[b])
        ],
    )

    docs = documents(
        spark, [(doc_id, " ".join(words)) for doc_id, words in words_by_id.items()]
    )
    assert_same_rows(
        find_duplicate_clusters(docs, block_words=block_words), expected.items()
    )
    assert len(set(expected.values())) == 53


def test_comparison_count_is_bounded_for_variants_and_shared_passages(monkeypatch):
    rng, comparisons = random.Random(8), []
    original = random_words(rng, 100)
    passage = random_words(rng, 70)
    texts = [apply_random_edits(rng, original, 3) for _ in range(1_000)] + [
        passage + random_words(rng, 30) for _ in range(1_000)
    ]
    columns = {
        "class_id": range(2_000),
        "sketches": compute_sketches(texts).tolist(),
        "text": list(map(" ".join, texts)),
    }
    original_aligns = ComparisonTile._aligns
    monkeypatch.setattr(
        ComparisonTile,
        "_aligns",
        lambda *args: comparisons.append(args) or original_aligns(*args),
    )
    assert len(list(ComparisonTile(pa.table(columns), METHOD).links())) == 999
    assert len(comparisons) < 1_500


def test_assigns_edge_case_rows_to_expected_clusters(spark):
    rng = random.Random(9)
    long_doc_words = random_words(rng, 150_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, " ".join(long_doc_words)),
        (11, "\n".join(apply_random_edits(rng, long_doc_words, 300)).upper()),
    ]
    rows += [
        (12, "a"),
        (12, "a"),
        (13, "one text"),
        (14, "another"),
        (15, "one text"),
        (15, "another"),
        (None, "a"),
    ]
    docs = documents(spark, rows)
    expected = {
        0: 0,
        1: 0,
        2: 0,
        3: 3,
        4: 4,
        5: 5,
        6: 6,
        10: 10,
        11: 10,
        12: 4,
        13: 13,
        14: 13,
        15: 13,
    }
    assert_same_rows(find_duplicate_clusters(docs), expected.items())


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs = documents(
        spark, [(2, "a b"), (1, "A  B"), (1, "A  B"), (3, None), (None, "a b")]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text"), [(1, "A  B"), (3, None), (None, "a b")]
    )
    assert not drop_near_duplicates(documents(spark, [])).collect()


@pytest.mark.parametrize("repeats", [1, 30])
def test_deduplicates_without_broadcast_for_unique_and_repeated_ids(
    spark, as_if_large, repeats
):
    rows = [(1, "a b"), (2, "A B")] * repeats + [(3, "c"), *[(None, "c")] * 9]
    deduplicated = drop_near_duplicates(documents(spark, rows))
    assert_same_rows(
        deduplicated.select("doc_id", "text"),
        [(1, "a b"), (3, "c"), *[(None, "c")] * 9],
    )


def test_clusters_match_brute_force_on_sample_documents(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    words_by_id = {row.doc_id: reference_tokenize(row.text) for row in docs.collect()}
    word_sets = {doc_id: set(words) for doc_id, words in words_by_id.items()}
    candidate_pairs = (
        (a, b)
        for a, b in combinations(words_by_id, 2)
        if 3 * len(word_sets[a] & word_sets[b]) > len(word_sets[a] | word_sets[b])
    )
    expected = connected_components(
        words_by_id,
        [
            (a, b)
            for a, b in candidate_pairs
            if are_similar(words_by_id[a], words_by_id[b])
        ],
    )
    assert_same_rows(find_duplicate_clusters(docs), expected.items())
