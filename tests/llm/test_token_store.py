"""Tests that token files match full-text tokenizer output and have the expected ORC indexes."""

import os
import random
from itertools import accumulate

import pyarrow as pa
import pytest
from pyarrow import orc

from shelfwatch.llm import tokenization
from shelfwatch.llm.token_store import TokenStoreLayout, read_tokens, write_tokens
from shelfwatch.llm.tokenization import Encoder, EncodingConfig
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words

END = 2


def encoding(filename="word_bpe_49k.json", word_by_word=True):
    return EncodingConfig.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{filename}", END, word_by_word
    )


def reference_encode(config, texts):
    tokenizer = config.tokenizer()
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]
        for text in texts
    ]


def test_word_by_word_matches_full_text_encoding_with_small_cache(monkeypatch):
    monkeypatch.setattr(tokenization, "_MEMORY_SLOTS", 64)
    monkeypatch.setattr(tokenization, "_MAX_REMEMBERED_BYTES", 5_000)
    rng, config = random.Random(12), encoding()
    fragments = [
        *"aZ7.' \t\n\x0b\x01\x1c\x85\xa0\u2028\u0301ΣİßÅ\U0001f375",
        " ",
        " ",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    encoder = Encoder(config)
    batches = [
        ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(4)]
        for _ in range(400)
    ]
    actual = [
        ids for batch in batches for ids in encoder.encode(pa.array(batch)).to_pylist()
    ]
    assert actual == reference_encode(
        config, [text for batch in batches for text in batch]
    )


def test_word_by_word_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError, match="white space"):
        encoding("byte_bpe_50k.json")


@pytest.mark.parametrize("arguments", [(), ("byte_bpe_50k.json", False)])
def test_documents_round_trip_in_doc_id_order(spark, tmp_path, as_if_large, arguments):
    rng = random.Random(13)
    config = encoding(*arguments)
    texts = [
        *EDGE_CASE_TEXTS,
        "long text " * 50_000,
        *(" ".join(random_words(rng, 5)) for _ in range(40)),
        *["same"] * 20,
    ]
    doc_ids = [None, *rng.choices(range(-5, 60), k=47), *[7] * 20]
    write_tokens(
        documents(spark, zip(doc_ids, texts, strict=True)), str(tmp_path), config
    )

    rows = read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    assert_same_rows(
        [(row.doc_id, row.ids) for row in rows],
        zip(doc_ids, reference_encode(config, texts), strict=True),
    )
    assert [row.doc_id for row in rows] == [None, *sorted(doc_ids[1:])]
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(len(row.ids) for row in rows)
    )


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_tokens(documents(spark, []), str(tmp_path), encoding())
    assert not read_tokens(spark, str(tmp_path)).collect()


def test_files_have_stripes_and_skip_row_groups_by_index_and_bloom_filter(
    spark, tmp_path
):
    docs_df = spark.range(0, 48_000, 2).selectExpr(
        "id AS doc_id", "sha2(string(id), 256) AS text"
    )
    layout = TokenStoreLayout(stripe_bytes=1 << 16, bloom_false_positives=1e-4)
    write_tokens(docs_df, str(tmp_path), encoding(), layout)
    assert all(
        orc.ORCFile(file).nstripes > 1 for file in tmp_path.glob("documents/*.orc")
    )

    def count_scanned_rows(doc_id):
        df = spark.read.orc(f"{tmp_path}/documents").filter(f"doc_id = {doc_id}")
        df.collect()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .collectLeaves()
            .head()
            .metrics()
            .apply("numOutputRows")
            .value()
        )

    assert 0 < count_scanned_rows(1_010) <= 1_000
    assert count_scanned_rows(1_011) == 0
    assert [
        row.doc_id
        for row in read_tokens(spark, str(tmp_path), [1_010, 1_011]).collect()
    ] == [1_010]
