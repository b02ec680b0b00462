"""Tests that vectorized word splitting and hashing match plain Python."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwatch.llm import words
from shelfwatch.llm.batches import bounded_batches, coalesce_batches

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAb0 \t\n\x00.é\U0001f375", max_size=30), max_size=8
)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None)


@HYPOTHESIS_SETTINGS
@given(
    TEXTS_STRATEGY,
    st.sampled_from([words.NOT_SPACE, words.ALPHANUMERIC, words.LETTERS]),
)
def test_split_words_matches_regex_findall(texts, char_class):
    actual, offsets = words.split_words(
        pa.array(["skipped", *texts], pa.string())[1:], char_class
    )
    expected = [
        re.findall(char_class + b"+", (text or "").encode().lower()) for text in texts
    ]
    assert [
        actual[start:end].to_pylist() for start, end in pairwise(offsets)
    ] == expected


@HYPOTHESIS_SETTINGS
@given(st.lists(st.text("a\x00", max_size=20)))
def test_hashes_are_equal_iff_words_are_equal(tokens):
    hashes = words.hash_words(pa.array(tokens, pa.string())).tolist()
    assert (
        len(set(tokens))
        == len(set(hashes))
        == len(set(zip(tokens, hashes, strict=True)))
    )


def test_occurrence_numbers_reset_for_each_item():
    hashes = words.mix64(np.array([5, 7, 5, 5, 7, 5, 5]))
    assert words.occurrence_numbers(hashes, np.array([0, 4, 4, 7])).tolist() == [
        0,
        0,
        1,
        2,
        0,
        0,
        1,
    ]


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY, st.integers(1, 50))
def test_splitting_and_coalescing_batches_preserves_rows(texts, batch_bytes):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    chunks = [
        chunk["text"].to_pylist()
        for chunk in bounded_batches([batch], "text", batch_bytes)
    ]
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(
        len("".join(filter(None, chunk[:-1])).encode()) <= batch_bytes
        for chunk in chunks
    )

    coalesced = list(coalesce_batches(bounded_batches([batch], "text", 1), batch_bytes))
    assert [text for chunk in coalesced for text in chunk["text"].to_pylist()] == texts
