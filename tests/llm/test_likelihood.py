"""Tests for lattice scoring, checked against exhaustive enumeration of segmentations."""

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfwatch.llm.lattice import Lattice, PieceModel, load_sentencepiece_scores
from shelfwatch.llm.likelihood import score_documents
from shelfwatch.llm.queries import read_table
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, reference_tokenize

SCORES = {
    b" ": -2,
    b"a": -1,
    b"b": -1.5,
    b" a": -1.2,
    b"ab": -2,
    b"bab": -3,
    b" abab": -4,
    "é".encode(): -9,
}
PIECES = list(dict.fromkeys([*(bytes([byte]) for byte in range(256)), *SCORES]))
MODEL = PieceModel.from_scores(SCORES)


def enumerate_segmentations(word_bytes):
    if not word_bytes:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word_bytes.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word_bytes[len(piece) :])
            )


def weighted_segmentations(word, probabilities):
    return [
        (piece_ids, probabilities[piece_ids].prod())
        for piece_ids in enumerate_segmentations(f" {word}".encode())
    ]


def refit_probabilities(probabilities, training_texts, prior_weight):
    counts = np.exp(MODEL.log_probs) * prior_weight
    counts[-1] += len(training_texts)
    for word in (word for text in training_texts for word in reference_tokenize(text)):
        segmentations = weighted_segmentations(word, probabilities)
        for piece_ids, weight in segmentations:
            np.add.at(counts, piece_ids, weight / sum(w for _, w in segmentations))
    return counts / counts.sum()


@pytest.mark.parametrize("passes", [0, 2])
def test_scoring_marginalizes_over_segmentations_and_fits_only_training_rows(
    spark, as_if_large, passes
):
    rng = random.Random(3)
    texts = [
        " ".join("".join(rng.choices("abAé", k=rng.randint(1, 6))) for _ in range(5))
        for _ in range(30)
    ]
    rows = [*enumerate(texts + EDGE_CASE_TEXTS[:-1]), (0, texts[0]), (None, "abab")]
    training_texts = [text for doc_id, text in rows if doc_id is None or doc_id % 3]
    probabilities = np.exp(MODEL.log_probs)
    for _ in range(passes):
        probabilities = refit_probabilities(
            probabilities, training_texts, prior_weight=10
        )
    counts = Counter(
        token for text in training_texts for token in [*reference_tokenize(text), None]
    )

    def build_expected_row(doc_id, text):
        words = reference_tokenize(text)
        tokens = [*reference_tokenize(text), None]
        marginals = [
            sum(weight for _, weight in weighted_segmentations(word, probabilities))
            for word in words
        ]
        base_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        score = sum(map(math.log10, [*marginals, probabilities[-1]]))
        return (
            doc_id,
            doc_id is not None and doc_id % 3 == 0,
            len(tokens),
            n_known,
            counts.total(),
            base_score,
            score,
        )

    actual = score_documents(
        documents(spark, rows),
        MODEL,
        F.expr("doc_id % 3 = 0"),
        passes,
        10,
        shard_bytes=60,
    )
    assert_same_rows(actual, [build_expected_row(*row) for row in rows])


def test_very_long_words_and_texts_do_not_underflow(spark):
    x_log_prob, space_log_prob = MODEL.log_probs[[ord("x"), ord(" ")]]
    assert Lattice(MODEL, pa.array(["x" * 70_000])).log_marginals() == pytest.approx(
        [space_log_prob + 70_000 * x_log_prob]
    )
    (row,) = score_documents(
        documents(spark, [(1, "x " * 300_000)]), MODEL, held_out=F.lit(True)
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (
        300_001,
        0,
        0,
        0,
    )
    assert row.score == pytest.approx(
        (300_000 * (space_log_prob + x_log_prob) + MODEL.log_probs[-1]) / math.log(10)
    )


def test_handles_empty_input_and_null_text(spark):
    assert not score_documents(documents(spark, []), MODEL, F.lit(False)).collect()
    (row,) = score_documents(
        documents(spark, [(1, None)]), MODEL, F.lit(False)
    ).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        1,
        1,
        pytest.approx(math.log10(2 / 3)),
    )


def test_adapting_pretrained_vocabulary_improves_held_out_likelihood(spark, tiny_dir):
    model = PieceModel.from_scores(
        load_sentencepiece_scores(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    )
    docs = read_table(spark, tiny_dir, "documents")
    pretrained_score, adapted_score = (
        score_documents(docs, model, F.expr("doc_id % 7 = 2"), passes)
        .filter("held_out")
        .agg(F.sum("score"))
        .first()[0]
        for passes in (0, 2)
    )
    assert 0.8 * pretrained_score < adapted_score < 0
