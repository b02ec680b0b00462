"""Order MinHash sketching and per-task near-duplicate matching of texts.

See Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). Each word k-mer is labelled with
its occurrence number, so repeated k-mers stay distinct. A sketch lists the few labelled k-mers with the lowest hashes
in text order. Two texts have the same sketch only if they contain those k-mers in the same order.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfwatch.llm.alignment import is_within_edit_distance
from shelfwatch.llm.words import (
    NOT_SPACE,
    counts_to_offsets,
    dictionary_encode_words,
    hash_ngrams,
    hash_words,
    occurrence_numbers,
    offsets_to_parent_indices,
    concat_ranges,
    mix64,
    split_words,
)

_HIGH_32_BITS_MASK = np.uint64(0xFFFFFFFF00000000)
_EDITS_PER_WORD_PARTITION = 4
_PADDING = 2


@dataclass(frozen=True)
class OrderMinHash:
    """LSH scheme that matches texts if they share a sketch and their edit similarity is at least ``similarity``.

    Words are split on ASCII whitespace, with A-Z lowercased. Edit similarity is one minus the word-level edit
    distance divided by the length of the longer text. For texts that share a fraction J of their k-mers in the same
    order, the false negative rate is about ``(1 - J ** kmers_per_sketch) ** sketches``. With the defaults that is
    1e-14 for J = 0.8, 1e-4 for J = 0.5 and 0.27 for J = 0.2, the overlap left after randomly editing 20% of the words.
    """

    similarity: float = 0.8
    kmer_words: int = 5
    kmers_per_sketch: int = 2
    sketches: int = 32

    def __post_init__(self):
        if (
            not 0.5 <= self.similarity <= 1
            or min(self.kmer_words, self.kmers_per_sketch, self.sketches) < 1
        ):
            raise ValueError(
                "The similarity must be from 0.5 to 1, and the counts at least 1."
            )

    def sketch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the word counts and a matrix of sketch hashes with one row per text."""
        words, word_offsets = split_words(texts, NOT_SPACE)
        kmers, kmer_offsets = self._labelled_kmers(
            hash_words(words), np.diff(word_offsets)
        )
        # Pack the position into the low 32 bits of each rank, so the minimum also gives the argmin.
        high_bits = kmers & _HIGH_32_BITS_MASK
        positions = np.arange(len(kmers), dtype=np.uint64)
        columns = []
        for multiplier in mix64(np.arange(self.sketches)) | np.uint64(1):
            ranks = high_bits * multiplier
            ranks |= positions
            min_positions = []
            for _ in range(self.kmers_per_sketch):
                min_positions.append(
                    np.minimum.reduceat(ranks, kmer_offsets[:-1]) & ~_HIGH_32_BITS_MASK
                )
                ranks[min_positions[-1]] |= _HIGH_32_BITS_MASK
            sketch = multiplier
            for kmer in kmers[np.sort(min_positions, axis=0)]:
                sketch = mix64(sketch + kmer)
            columns.append(sketch)
        return np.diff(word_offsets), np.stack(columns, axis=1).view(np.int64)

    def allowed_edits(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance for a match, given the length of the longer text in each pair."""
        return (lengths * (1 - self.similarity) + 1e-6).astype(np.int64)

    def signatures(
        self, texts: pa.Array, frequencies: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return prefix-filter signatures (hashes of rare word triples) and the text index of each signature.

        Any two similar texts share a signature. With words sorted by their hashed ``frequencies``, the first
        ``2 * num_classes + 1`` shared words fall within a prefix of that length plus the number of unshared words,
        and three of them hash to the same class (Wang et al., "Local Similarity Search for Unstructured Text", 2016).
        """
        tokens, offsets = hash_word_occurrences(texts)
        tokens = tokens[
            np.lexsort(
                (
                    tokens,
                    frequencies[tokens % np.uint64(len(frequencies))],
                    offsets_to_parent_indices(offsets),
                )
            )
        ]
        text_indices, num_classes, max_unshared = self._class_counts(
            np.diff(offsets) - _PADDING
        )
        prefix_lengths = np.minimum(
            max_unshared + 2 * num_classes + 1, np.diff(offsets)[text_indices]
        )

        prefixes = tokens[concat_ranges(offsets[text_indices], prefix_lengths)]
        groups = np.repeat(
            counts_to_offsets(num_classes)[:-1], prefix_lengths
        ) + prefixes.view(np.int64) % np.repeat(num_classes, prefix_lengths)
        order = np.argsort(groups, kind="stable")
        prefixes = prefixes[order]
        group_starts = np.searchsorted(groups[order], groups[order])
        positions = np.arange(len(prefixes))
        hashes = prefixes
        for _ in range(2):
            num_preceding = positions - group_starts[positions]
            positions = concat_ranges(group_starts[positions], num_preceding)
            hashes = np.repeat(hashes, num_preceding) + prefixes[positions]
        return hashes.view(np.int64), np.repeat(text_indices, prefix_lengths)[positions]

    def _class_counts(
        self, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, class count and maximum number of unshared words for each signature set.

        The class count is a power of two determined by the longer text of a pair. A text therefore gets a second set
        if a match could be long enough to use the next power; such a match must contain nearly all of its words.
        """
        max_edits = self.allowed_edits(lengths)
        num_classes = 1 << np.log2(
            np.maximum(max_edits // _EDITS_PER_WORD_PARTITION, 1)
        ).astype(np.int64)
        next_edits = 2 * num_classes * _EDITS_PER_WORD_PARTITION
        extra_indices = np.flatnonzero(
            self.allowed_edits(lengths / self.similarity) >= next_edits
        )
        min_shared = (
            next_edits[extra_indices] * self.similarity / (1 - self.similarity)
        ).astype(np.int64)
        text_indices = np.append(np.arange(len(lengths)), extra_indices)
        return (
            text_indices,
            np.append(num_classes, 2 * num_classes[extra_indices]),
            np.append(max_edits, lengths[extra_indices] - min_shared),
        )

    def _labelled_kmers(
        self, hashes: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return occurrence-labelled k-mer hashes and per-text offsets. Short texts are padded to exactly one k-mer."""
        padded_lengths = np.maximum(lengths, self.kmer_words)
        starts = counts_to_offsets(padded_lengths)[:-1]
        counts = padded_lengths - self.kmer_words + 1
        padded = np.zeros(padded_lengths.sum(), np.uint64)
        padded[concat_ranges(starts, lengths)] = hashes
        kmers = hash_ngrams(padded, self.kmer_words)[concat_ranges(starts, counts)]
        offsets = counts_to_offsets(counts)
        return mix64(kmers + occurrence_numbers(kmers, offsets)), offsets


def hash_word_occurrences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return (word, occurrence number) hashes and per-text offsets, padded so that even one word forms a triple."""
    words, offsets = split_words(texts, NOT_SPACE)
    hashes = np.insert(hash_words(words), np.repeat(offsets[1:], _PADDING), 0)
    offsets = counts_to_offsets(np.diff(offsets) + _PADDING)
    return mix64(hashes + occurrence_numbers(hashes, offsets)), offsets


class ComparisonTile:
    """A block of texts to compare, each with its ``sketches`` and its current cluster (``class_id``)."""

    def __init__(self, table: pa.Table, minhash: OrderMinHash):
        words, offsets = split_words(table["text"].combine_chunks(), NOT_SPACE)
        _, codes = dictionary_encode_words(words)
        hashes = mix64(codes)
        labelled_hashes = hashes + occurrence_numbers(hashes, offsets)
        _, tokens, counts = np.unique(
            labelled_hashes, return_inverse=True, return_counts=True
        )
        frequency_ranks = np.argsort(np.argsort(counts, kind="stable"))

        self._limits = minhash.allowed_edits(np.diff(offsets)).tolist()
        self._words = np.split(codes, offsets[1:-1])
        self._tokens = [
            np.sort(ranks) for ranks in np.split(frequency_ranks[tokens], offsets[1:-1])
        ]
        self._lone_tokens = np.count_nonzero(counts == 1)
        self._last_holder = np.full(len(counts), -1)
        self._sketches = table["sketches"].to_pylist()
        self._class_ids = table["class_id"].to_pylist()
        self._merged_into = {cluster_id: cluster_id for cluster_id in self._class_ids}

    def links(self) -> Iterator[tuple[int, int]]:
        """Yield a minimal set of edges between cluster ids that connects all matching texts.

        Texts in the same cluster are never compared, so a cluster of near-duplicates costs one alignment per member.
        Prefix filtering also skips texts that only share a passage: each edit removes at most one word, so matching
        texts share a word among their ``allowed_edits + 1`` rarest, and only those are looked up.
        """
        inverted_index = defaultdict(lambda: defaultdict(list))
        for text_idx, tokens in enumerate(self._tokens):
            prefix = tokens[: self._limits[text_idx] + 1]
            postings = [
                inverted_index[token]
                for token in prefix[prefix >= self._lone_tokens].tolist()
            ]
            self._last_holder[tokens] = text_idx
            root, sketches, visited = (
                self._current(self._class_ids[text_idx]),
                set(self._sketches[text_idx]),
                set(),
            )
            for cluster_id, members in (
                entry for clusters in postings for entry in clusters.items()
            ):
                other_root = self._current(cluster_id)
                if other_root == root:
                    continue
                unvisited = (other for other in members if other not in visited)
                candidates = (
                    other
                    for other in unvisited
                    if not sketches.isdisjoint(self._sketches[other])
                )
                if any(self._aligns(text_idx, other) for other in candidates):
                    yield root, other_root
                    self._merged_into[root] = other_root
                    root = other_root
                else:
                    visited.update(members)
            for clusters in postings:
                clusters[root].append(text_idx)

    def _current(self, cluster_id: int) -> int:
        while (parent := self._merged_into[cluster_id]) != cluster_id:
            self._merged_into[cluster_id] = self._merged_into[parent]
            cluster_id = parent
        return cluster_id

    def _aligns(self, text_idx: int, other_idx: int) -> bool:
        max_length = max(len(self._words[text_idx]), len(self._words[other_idx]))
        max_edits = max(self._limits[text_idx], self._limits[other_idx])
        num_shared = np.count_nonzero(
            self._last_holder[self._tokens[other_idx]] == text_idx
        )
        return num_shared >= max_length - max_edits and is_within_edit_distance(
            self._words[text_idx], self._words[other_idx], max_edits
        )
