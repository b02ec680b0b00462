"""A linear language classifier over mean-pooled embeddings of hashed subwords, trained with NumPy.

See Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). Subwords are the byte n-grams (n = 1 to 4)
of a word padded with a space on each side. Words are sequences of letters, with A-Z lowercased.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa

from shelfwatch.llm.words import (
    LETTERS,
    counts_to_offsets,
    dictionary_encode_words,
    flatten_to_bytes,
    concat_ranges,
    split_words,
    segment_sums,
)

_SUBWORD_BYTES = (1, 2, 3, 4)
# Knuth's multiplier for hashing 32-bit integers.
_MULTIPLIER = np.uint32(2654435761)
_MAX_EXCERPT_WORDS = 12
_CALIBRATION_EVERY = 5


@dataclass(frozen=True)
class TrainingConfig:
    """Sample limits, model size, SGD hyperparameters and rejection thresholds.

    A prediction is accepted if its probability is at least 0.5, calibration precision at that confidence reaches
    ``min_precision``, and at least ``min_familiar_share`` of the text's subwords were seen in training.
    """

    max_examples: int = 4_000
    max_bytes: int = 32 << 20
    hash_bits: int = 18
    dimensions: int = 16
    epochs: int = 4
    learning_rate: float = 0.5
    min_precision: float = 0.95
    min_familiar_share: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``embeddings`` has one column per hash bucket and ``output`` one per language. ``familiar`` marks the buckets
    seen in training. Mean pooling discards text length, so the logits of a text with n subwords are scaled by
    ``sharpness * n / (n + half_evidence)``.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    familiar: np.ndarray
    sharpness: float = 1.0
    half_evidence: float = 1.0
    min_confidence: float = 0.5
    min_familiar_share: float = 0.0

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the predicted language index, its probability and an acceptance flag for each full text."""
        logits, subword_counts, coverage = self.evidence(texts)
        probabilities = self.probabilities(logits, subword_counts)
        confidence = probabilities.max(axis=1)
        accepted = (confidence >= self.min_confidence) & (
            coverage >= self.min_familiar_share
        )
        return probabilities.argmax(axis=1), confidence, accepted

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's raw logits, subword count and fraction of subwords seen in training."""
        words, text_offsets = split_words(texts, LETTERS)
        words, word_indices = dictionary_encode_words(words)
        buckets, word_offsets = subword_buckets(
            words, len(self.familiar).bit_length() - 1
        )
        word_indices = word_indices.astype(np.intp)
        subword_counts = segment_sums(np.diff(word_offsets)[word_indices], text_offsets)

        def mean_pool(values: np.ndarray) -> np.ndarray:
            word_sums = segment_sums(values[buckets].astype(np.float64), word_offsets)
            return segment_sums(word_sums[word_indices], text_offsets) / np.maximum(
                subword_counts, 1
            )

        hidden = np.stack(
            [mean_pool(dimension) for dimension in self.embeddings], axis=1
        )
        return hidden @ self.output, subword_counts, mean_pool(self.familiar)

    def probabilities(
        self, logits: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        return _softmax(
            logits
            * (self.sharpness * subword_counts / (subword_counts + self.half_evidence))[
                :, None
            ]
        )


def subword_buckets(words: pa.Array, hash_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of every subword in ``words`` and the per-word offsets into that array."""
    data, byte_offsets = flatten_to_bytes(words)
    lengths = np.diff(byte_offsets) + 2
    starts = counts_to_offsets(lengths)
    padded = np.full(starts[-1] + 4, ord(" "), np.uint8)
    padded[concat_ranges(starts[:-1] + 1, lengths - 2)] = np.frombuffer(data, np.uint8)
    byte_windows = np.ndarray(starts[-1], "<u4", padded, strides=(1,))

    sizes = np.array(_SUBWORD_BYTES)
    counts = np.maximum(lengths[:, None] - sizes + 1, 0)
    masks = np.repeat(
        np.tile(256**sizes - 1, len(lengths)).astype(np.uint32), counts.ravel()
    )
    subwords = (
        byte_windows[concat_ranges(np.repeat(starts[:-1], len(sizes)), counts.ravel())]
        & masks
    )
    return ((subwords * _MULTIPLIER) >> np.uint32(32 - hash_bits)).astype(
        np.intp
    ), counts_to_offsets(counts.sum(axis=1))


def fit(
    texts: Sequence[str], labels: Sequence[str], config: TrainingConfig
) -> LanguageModel:
    """Train on 80% of each language's ``texts`` and calibrate on the rest.

    Each text is augmented with a random excerpt of a few words, so the model also learns to classify short texts.
    """
    rng = np.random.default_rng(config.seed)
    languages = tuple(sorted(set(labels)))
    train_set, calibration_set = [], []
    for target, language in enumerate(languages):
        language_texts = (
            text for text, label in zip(texts, labels, strict=True) if label == language
        )
        for i, text in enumerate(language_texts, 1):
            examples = train_set if i % _CALIBRATION_EVERY else calibration_set
            examples += [(text, target), (_sample_excerpt(text, rng), target)]
    model = _fit_sgd(train_set, languages, config, rng)
    return (
        _calibrate(model, calibration_set or train_set, config) if train_set else model
    )


def _sample_excerpt(text: str, rng: np.random.Generator) -> str:
    words = text.split()
    start = rng.integers(len(words))
    return " ".join(words[start : start + 1 + rng.integers(_MAX_EXCERPT_WORDS)])


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


def _fit_sgd(
    examples: list[tuple[str, int]],
    languages: tuple[str, ...],
    config: TrainingConfig,
    rng: np.random.Generator,
) -> LanguageModel:
    """Minimize cross-entropy using per-example SGD with linear learning rate decay."""
    bags = []
    seen_buckets = np.zeros(1 << config.hash_bits, bool)
    for text, target in examples:
        subwords, _ = subword_buckets(
            split_words(pa.array([text]), LETTERS)[0], config.hash_bits
        )
        buckets, counts = np.unique(subwords.astype(np.int32), return_counts=True)
        seen_buckets[buckets] = True
        if len(buckets):
            bags.append((buckets, (counts / counts.sum()).astype(np.float32), target))

    embeddings = np.zeros((len(seen_buckets), config.dimensions), np.float32)
    output = rng.normal(
        0, config.dimensions**-0.5, (config.dimensions, len(languages))
    ).astype(np.float32)
    order = [
        bag_idx for _ in range(config.epochs) for bag_idx in rng.permutation(len(bags))
    ]
    for step, bag_idx in enumerate(order):
        buckets, frequencies, target = bags[bag_idx]
        bag_embeddings = embeddings[buckets]
        hidden = frequencies @ bag_embeddings
        error = _softmax(hidden @ output)
        error[target] -= 1
        error *= config.learning_rate * (1 - step / len(order))
        # Normalize each update by the squared norm of its input, so long and short texts have a similar effect.
        embeddings[buckets] = bag_embeddings - np.outer(
            frequencies / (frequencies @ frequencies), output @ error
        )
        output -= np.outer(hidden / (1 + hidden @ hidden), error)

    # Project onto the output layer's column space: only it affects the logits, and its rank is at most len(languages).
    basis, output = np.linalg.qr(output)
    return LanguageModel(
        languages, np.ascontiguousarray((embeddings @ basis).T), output, seen_buckets
    )


def _calibrate(
    model: LanguageModel, examples: list[tuple[str, int]], config: TrainingConfig
) -> LanguageModel:
    """Grid-search the logit scaling by log loss, then pick the lowest threshold that meets ``min_precision``."""
    texts, targets = zip(*examples, strict=True)
    logits, subword_counts, _ = map(
        np.concatenate,
        zip(*(model.evidence(pa.array([text])) for text in texts), strict=True),
    )
    # Smooth the labels, as in Platt scaling, to avoid overconfidence on a perfectly classified sample.
    soft_targets = np.eye(len(model.languages))[list(targets)] + 1 / (
        len(examples) * len(model.languages)
    )

    def log_loss(candidate: LanguageModel) -> float:
        return -(
            soft_targets
            * np.log(
                candidate.probabilities(logits, subword_counts) + np.finfo(float).tiny
            )
        ).sum()

    grid = product(np.geomspace(0.1, 10, 25), np.geomspace(1, 1000, 13))
    model = min(
        (
            replace(model, sharpness=scale, half_evidence=midpoint)
            for scale, midpoint in grid
        ),
        key=log_loss,
    )

    probabilities = model.probabilities(logits, subword_counts)
    confidence_order = np.argsort(-probabilities.max(axis=1), kind="stable")
    is_correct = (probabilities.argmax(axis=1) == targets)[confidence_order]
    meets_precision = np.cumsum(is_correct) >= config.min_precision * np.arange(
        1, len(is_correct) + 1
    )
    threshold = probabilities.max(axis=1)[confidence_order][meets_precision].min(
        initial=1.0
    )
    return replace(
        model,
        min_confidence=max(threshold, 0.5),
        min_familiar_share=config.min_familiar_share,
    )
