"""A unigram model of subword pieces and its segmentation lattice.

See Kudo, "Subword Regularization" (2018). A segmentation's probability is the product of its piece probabilities,
and a word's probability is the sum over all its segmentations. Pieces are UTF-8 byte strings, and every word is
prefixed with a space.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from shelfwatch.llm.words import (
    counts_to_offsets,
    flatten_to_bytes,
    offsets_to_parent_indices,
    concat_ranges,
)

# Sentinel appended to each word. No piece contains it, so arcs cannot cross word boundaries.
_STOP_SYMBOL = 256
_NUM_SYMBOLS = 257


@dataclass(frozen=True)
class PieceModel:
    """Natural log probabilities of the pieces, with the end-of-text token last, and a trie for piece lookup.

    ``trie_steps[n]`` encodes the (parent, byte) transition to node ``n + 1``. ``trie_pieces[n + 1]`` is the id of
    the piece that ends at that node, or negative if there is none.
    """

    log_probs: np.ndarray
    trie_steps: pd.Index
    trie_pieces: np.ndarray

    @classmethod
    def from_scores(cls, scores: Mapping[bytes, float]) -> PieceModel:
        """Build a model by normalising log ``scores``.

        Missing single bytes and the end-of-text token get the minimum score, so any text can be segmented.
        """
        min_score = min(scores.values(), default=0.0)
        all_scores = {bytes([byte]): min_score for byte in range(256)} | dict(scores)
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in all_scores:
            node = 0
            for byte in piece:
                node = transitions.setdefault(
                    node * _NUM_SYMBOLS + byte, len(transitions) + 1
                )
            terminal_nodes.append(node)
        trie_pieces = np.full(len(transitions) + 1, -1)
        trie_pieces[terminal_nodes] = np.arange(len(all_scores))
        weights = np.array([*all_scores.values(), min_score])
        return cls(
            weights - np.logaddexp.reduce(weights),
            pd.Index(list(transitions)),
            trie_pieces,
        )

    def updated(self, counts: np.ndarray, prior_weight: float) -> PieceModel:
        """Return a copy re-estimated from ``counts``, with this model as a prior of total mass ``prior_weight``."""
        log_counts = np.log(counts, out=np.full(len(counts), -np.inf), where=counts > 0)
        weights = np.logaddexp(log_counts, self.log_probs + np.log(prior_weight))
        return replace(self, log_probs=weights - np.logaddexp.reduce(weights))


def load_sentencepiece_scores(path: str) -> dict[bytes, float]:
    """Load the log score of each non-special piece from a SentencePiece model file.

    Unigram scores are used unchanged. BPE models store negated merge ranks instead, which are converted to log
    weights using Zipf's law.
    """
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    ids = [
        piece_id
        for piece_id in range(len(processor))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array([processor.get_score(piece_id) for piece_id in ids])
    if (scores == scores.round()).all():
        scores = -np.log1p(np.minimum(-scores, len(processor)))
    pieces = (
        processor.id_to_piece(piece_id).replace("▁", " ").encode() for piece_id in ids
    )
    return dict(zip(pieces, scores.tolist(), strict=True))


class Lattice:
    """Segmentation lattices for a batch of words, with a node per byte boundary and an arc per matching piece."""

    def __init__(self, model: PieceModel, words: pa.Array):
        data, offsets = flatten_to_bytes(words)
        lengths = np.diff(offsets)
        self._model = model
        self._bounds = counts_to_offsets(lengths + 2)
        self._first, self._last = self._bounds[:-1], self._bounds[1:] - 1
        symbols = np.full(self._bounds[-1], _STOP_SYMBOL)
        symbols[self._first] = ord(" ")
        symbols[concat_ranges(self._first + 1, lengths)] = np.frombuffer(data, np.uint8)

        arcs = _find_pieces(model, symbols)
        # Arcs that end at the same offset within their words are independent, so they are processed as one layer.
        depths = concat_ranges(0, lengths + 2).astype(
            np.min_scalar_type(lengths.max(initial=0) + 2)
        )[arcs[1]]
        self._starts, self._ends, self._pieces = arcs[
            :, np.argsort(depths, kind="stable")
        ]
        self._weights = model.log_probs[self._pieces]
        self._layers = [
            slice(*layer)
            for layer in pairwise(counts_to_offsets(np.bincount(depths)).tolist())
        ]

    def log_marginals(self) -> np.ndarray:
        """Return each word's natural log probability, marginalised over all its segmentations."""
        return self._sweep(self._first, self._starts, self._ends, self._layers)[
            self._last
        ]

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Compute expected piece counts with the forward-backward algorithm, weighting words by ``word_counts``."""
        forward = self._sweep(self._first, self._starts, self._ends, self._layers)
        backward = self._sweep(self._last, self._ends, self._starts, self._layers[::-1])
        word_indices = offsets_to_parent_indices(self._bounds)[self._starts]
        posteriors = np.exp(
            forward[self._starts]
            + self._weights
            + backward[self._ends]
            - forward[self._last][word_indices]
        )
        return np.bincount(
            self._pieces,
            posteriors * word_counts[word_indices],
            len(self._model.log_probs),
        )

    def _sweep(
        self,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        layers: list[slice],
    ) -> np.ndarray:
        """Compute, for each node, the log-sum-exp of the weights of all paths from its word's origin node."""
        log_totals = np.full(self._bounds[-1], -np.inf)
        log_totals[origins] = 0.0
        for layer in layers:
            np.logaddexp.at(
                log_totals,
                targets[layer],
                log_totals[sources[layer]] + self._weights[layer],
            )
        return log_totals


def _find_pieces(model: PieceModel, symbols: np.ndarray) -> np.ndarray:
    """Return the start, end and piece id of every match, using a vectorised trie traversal from all positions."""
    arcs = [np.zeros((3, 0), np.int64)]
    starts = np.arange(len(symbols))
    nodes = np.zeros(len(symbols), np.int64)
    length = 0
    while len(starts):
        nodes = (
            model.trie_steps.get_indexer(
                nodes * _NUM_SYMBOLS + symbols[starts + length]
            )
            + 1
        )
        active = np.flatnonzero(nodes)
        starts = starts[active]
        nodes = nodes[active]
        length = length + 1
        piece_ids = model.trie_pieces[nodes]
        matched = np.flatnonzero(piece_ids >= 0)
        arcs.append(
            np.stack([starts[matched], starts[matched] + length, piece_ids[matched]])
        )
    return np.concatenate(arcs, axis=1)
