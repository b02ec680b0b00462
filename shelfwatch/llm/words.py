"""Vectorised tokenisation and hashing of Arrow text batches, with no per-word Python calls.

Ragged arrays are stored as flat values plus offsets: segment ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

import re

import numpy as np
import pyarrow as pa

# Patterns matching the word bytes of UTF-8 text. Non-ASCII characters always count as word characters.
NOT_SPACE = rb"[^\x20\x09-\x0D]"
ALPHANUMERIC = rb"[0-9A-Za-z\x80-\xFF]"
LETTERS = rb"[A-Za-z\x80-\xFF]"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the total element count."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each (start, count) pair."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    non_empty = np.diff(offsets) > 0
    totals = np.zeros(len(non_empty), values.dtype)
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return totals


def flatten_to_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_words(
    texts: pa.Array, char_class: bytes, lower: bool = True
) -> tuple[pa.Array, np.ndarray]:
    """Split ``texts`` into words, defined as maximal runs of bytes matching ``char_class``.

    Returns a flat array of words and each text's offsets into it. Null texts yield no words.
    """
    data, text_offsets = flatten_to_bytes(texts)
    separators = re.sub(char_class, b"", bytes(range(256)))
    word_byte_table = np.ones(256, np.uint8)
    word_byte_table[list(separators)] = 0
    in_word = np.frombuffer(
        b"\0" + data.translate(word_byte_table.tobytes()) + b"\0", bool
    )
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)

    word_bytes = data.translate(
        bytes(range(256)).lower() if lower else None, separators
    )
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(ends - starts)),
        pa.py_buffer(word_bytes),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ), np.searchsorted(starts, text_offsets)


def dictionary_encode_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct ``words`` in order of first appearance, and each word's index into that dictionary."""
    encoded = words.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    values = values.astype(np.uint64) + _GOLDEN
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each whole word, stable across processes. Words are read in 8-byte blocks."""
    data, word_offsets = flatten_to_bytes(words)
    block_counts = (np.diff(word_offsets) + 7) // 8
    block_starts = np.repeat(word_offsets[:-1], block_counts) + 8 * concat_ranges(
        0, block_counts
    )
    remaining_bytes = np.repeat(word_offsets[1:], block_counts) - block_starts
    sliding_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    blocks = sliding_view[block_starts] & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
    return segment_sums(
        mix64(blocks + remaining_bytes.astype(np.uint64) * _GOLDEN),
        counts_to_offsets(block_counts),
    )


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every window of ``ngram_size`` consecutive ``hashes``. The result is indexed by start position."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = np.zeros(num_ngrams, np.uint64)
    for shift in range(ngram_size):
        ngram_hashes *= _GOLDEN
        ngram_hashes += hashes[shift : shift + num_ngrams]
    return mix64(ngram_hashes)


def occurrence_numbers(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each element, count the earlier occurrences of the same hash within its segment."""
    keys = hashes + offsets_to_parent_indices(offsets).astype(np.uint64)
    sort_order = np.argsort(keys, kind="stable")
    positions = np.arange(len(keys))
    is_run_start = np.diff(keys[sort_order], prepend=np.uint64(0)) != 0
    occurrences = np.empty(len(keys), np.uint64)
    occurrences[sort_order] = positions - np.maximum.accumulate(
        positions * is_run_start
    )
    return occurrences
