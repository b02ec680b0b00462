"""Batch encoding of texts to token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import os
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelfwatch.llm.words import (
    NOT_SPACE,
    counts_to_offsets,
    dictionary_encode_words,
    hash_words,
    split_words,
)

_TEXTS_PER_CALL = 256
_WORDS_PER_TEXT = 64
_SEPARATOR = b" \x01 "
_MAX_REMEMBERED_BYTES = 64 << 20
_MEMORY_SLOTS = 1 << 22
_PROBE_TEXT = "One  two,\tthree's\r\n4 é"


@dataclass(frozen=True)
class EncodingConfig:
    """A tokenizer's JSON ``definition`` and the ``end_id`` appended to every text. No other special token is added.

    Set ``word_by_word`` only if the tokenizer discards whitespace and never merges across it, as with end-of-word
    suffix and WordPiece tokenizers. Each task then encodes a distinct word only once, which is several times faster.
    """

    definition: str
    end_id: int
    word_by_word: bool = False

    @classmethod
    def from_file(
        cls, path: str, end_id: int, word_by_word: bool = False
    ) -> EncodingConfig:
        """Load the tokenizer file on the driver; its contents are serialized to the executors with the job."""
        encoding = cls(Path(path).read_text(encoding="utf-8"), end_id, word_by_word)
        text_ids, *ids_per_word = _encode_each(
            encoding.tokenizer(), pa.array([_PROBE_TEXT, *_PROBE_TEXT.split()])
        ).to_pylist()
        if word_by_word and text_ids != list(chain(*ids_per_word)):
            raise ValueError(
                f"The tokenizer in {path} encodes white space, so it can't be applied word by word."
            )
        return encoding

    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class Encoder:
    """Per-task text encoder with a word cache that is cleared when full."""

    def __init__(self, encoding: EncodingConfig):
        # Spark allocates one core per task, so tokenizer threads would only contend for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._encoding = encoding
        self._tokenizer = encoding.tokenizer()
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each full text, followed by the end id. Nulls are treated as empty."""
        ids = (
            self._word_by_word(texts)
            if self._encoding.word_by_word
            else _encode_each(self._tokenizer, texts)
        )
        offsets = ids.offsets.to_numpy()
        ids_with_eos = np.insert(
            ids.values.to_numpy(), offsets[1:], self._encoding.end_id
        )
        return pa.ListArray.from_arrays(offsets + np.arange(len(offsets)), ids_with_eos)

    def _word_by_word(self, texts: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        words, offsets = split_words(texts, NOT_SPACE, lower=False)
        words, word_indices = dictionary_encode_words(words)
        slots = (hash_words(words) % _MEMORY_SLOTS).astype(np.intp)
        cache_indices = self._slots[slots]
        words = words.cast(pa.binary())
        is_miss = pc.not_equal(self._words.take(cache_indices), words).to_numpy(
            zero_copy_only=False
        )
        new_words = words.filter(is_miss)
        self._slots[slots[is_miss]] = cache_indices[is_miss] = len(
            self._words
        ) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays(
            [self._ids, _encode_words(self._tokenizer, new_words)]
        )

        ids_per_word = self._ids.take(cache_indices).take(word_indices)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(offsets), ids_per_word.values
        )

    def _forget(self) -> None:
        """Reset the cache. Each slot holds the index of the last word hashed to it, initially the empty word."""
        self._slots = np.zeros(_MEMORY_SLOTS, np.int32)
        self._words, self._ids = pa.array([b""]), pa.array([[]], pa.list_(pa.int32()))


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Encode words like ``_encode_each``, but faster, by joining them into batches with a rare separator token."""
    separator_ids = tokenizer.encode(_SEPARATOR.decode(), add_special_tokens=False).ids
    if len(separator_ids) == 1:
        batches = pa.ListArray.from_arrays(
            [*range(0, len(words), _WORDS_PER_TEXT), len(words)], words
        )
        texts = pc.binary_join_element_wise(
            pc.binary_join(batches, _SEPARATOR), b"", _SEPARATOR
        )
        ids = _encode_each(tokenizer, texts).values.to_numpy()
        word_ends = np.flatnonzero(ids == separator_ids[0])
        # A word that contains the separator token adds extra matches, which forces the fallback below.
        if len(word_ends) == len(words):
            return pa.ListArray.from_arrays(
                np.append(0, word_ends - np.arange(len(word_ends))),
                np.delete(ids, word_ends),
            )
    return _encode_each(tokenizer, words)


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    chunks = [pa.array([], pa.list_(pa.int32()))]
    for start in range(0, len(texts), _TEXTS_PER_CALL):
        strings = (
            texts.slice(start, _TEXTS_PER_CALL)
            .cast(pa.string())
            .fill_null("")
            .to_numpy(zero_copy_only=False)
        )
        ids = [
            encoded.ids
            for encoded in tokenizer.encode_batch_fast(
                strings.tolist(), add_special_tokens=False
            )
        ]
        values = np.fromiter(chain.from_iterable(ids), np.int32)
        chunks.append(
            pa.ListArray.from_arrays(counts_to_offsets(list(map(len, ids))), values)
        )
    return pa.concat_arrays(chunks)
