"""Tests for winnowing-based decontamination, checked against brute-force n-gram matching."""

import random
from itertools import groupby

import numpy as np
import pytest

from shelfwatch.llm import decontamination
from shelfwatch.llm.decontamination import benchmark_overlap, drop_contaminated, winnow
from shelfwatch.llm.words import mix64
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_tokenize,
    random_words,
    table,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(doc_id, text, items, window_words):
    words = reference_tokenize(text, WORD_PATTERN)
    matched_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, reference_tokenize(item_text, WORD_PATTERN))
        for item_id, item_text in items
    ):
        size = min(len(item_words), window_words)
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        }
        for start in range(len(words)):
            if size and tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                item_ids.add(item_id)
    spans = [
        list(span)
        for is_match, span in groupby(range(len(words)), matched_positions.__contains__)
        if is_match
    ]
    return (
        doc_id,
        len(words),
        len(matched_positions),
        [(span[0], span[-1] + 1) for span in spans],
        sorted(item_ids - {None}),
    )


@pytest.mark.parametrize(("window_words", "filter_bits"), [(10, 1 << 20), (4, 64)])
def test_benchmark_overlap_matches_brute_force(
    spark, as_if_large, monkeypatch, window_words, filter_bits
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", filter_bits)
    rng = random.Random(10)
    passages = [
        random_words(rng, size, vocabulary=size * 3) for size in [*range(1, 13), 25, 40]
    ] + [["la"] * 12]
    items = [
        *enumerate(map(" ".join, passages)),
        (20, None),
        (21, "?!"),
        (None, "É"),
        (3, " ".join(passages[3])),
    ]

    def generate_text():
        fragments = (
            rng.choice(passages)[rng.randrange(3) :][: rng.randrange(30)]
            for _ in range(rng.randrange(6))
        )
        return "".join(
            rng.choice([word, word.upper()]) + rng.choice(" \n-_")
            for fragment in fragments
            for word in fragment
        )

    unigram = passages[0][0]
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, unigram, unigram, *(generate_text() for _ in range(150))]
        ),
        (None, "la " * 30),
        (7, unigram),
    ]
    actual = benchmark_overlap(
        documents(spark, rows), table(spark, ITEMS_SCHEMA, items), window_words
    ).drop("text_hash")
    assert_same_rows(
        actual, [brute_force_contamination(*row, items, window_words) for row in rows]
    )


def test_winnowing_has_expected_fingerprint_density():
    fingerprints, _, sizes = winnow(
        mix64(np.arange(10_009)), np.arange(10_000), length=10
    )
    assert (
        len(fingerprints) == pytest.approx(10_000 * 2 / 7, rel=0.05)
        and (sizes - 9).sum() == 10_000
    )


def test_drops_contaminated_rows_including_match_at_end_of_long_text(spark):
    passage = " ".join(random_words(random.Random(11), 10))
    rows = [
        (1, "x " * 300_000 + passage),
        (1, "clean"),
        (None, passage),
        (None, None),
        (2, ""),
        (2, ""),
    ]
    docs = documents(spark, [*rows, (3, "la " * 40_000)])
    clean_docs = drop_contaminated(
        docs, table(spark, ITEMS_SCHEMA, [(1, passage), (2, "la la")])
    )
    assert clean_docs.columns == docs.columns
    assert_same_rows(clean_docs.select("doc_id", "text"), [rows[1], *rows[3:]])


def test_handles_empty_corpus_or_benchmark(spark):
    assert not benchmark_overlap(
        documents(spark, []), table(spark, ITEMS_SCHEMA, [(1, "a")])
    ).collect()
    actual = benchmark_overlap(
        documents(spark, [(1, "a")]), table(spark, ITEMS_SCHEMA, [])
    )
    assert actual.drop("text_hash").collect() == [(1, 1, 0, [], [])]
