"""Tests for the corpus queries on the sample tables."""

import os
import zlib
from itertools import accumulate
from statistics import mean

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from shelfwatch.llm import queries
from shelfwatch.specs import load_spec_sql
from tests.brute_force import group_by
from tests.compare import assert_matches_sql, assert_same_rows, sql_rows


def is_held_out(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds == 2


@pytest.mark.parametrize(
    "query",
    [queries.nearest_embeddings, queries.benchmark_contamination, queries.page_archive],
)
def test_query_matches_sql_spec(spark, sample_dir, query):
    assert_matches_sql(
        query(spark, sample_dir), sample_dir, load_spec_sql(query.__name__)
    )


def test_revisit_records_resolve_to_response_payload(spark, tiny_dir, tmp_path):
    pages = pq.read_table(f"{tiny_dir}/pages.parquet")
    duplicate_pages = pages.set_column(
        2, "html", pages["html"].take([n % 7 or None for n in range(len(pages))])
    )
    pq.write_table(duplicate_pages, tmp_path / "pages.parquet")
    assert_matches_sql(
        queries.page_archive(spark, str(tmp_path)),
        str(tmp_path),
        load_spec_sql("page_archive"),
    )


def test_base_scores_match_sql_spec(spark, sample_dir, tmp_path):
    docs = pq.read_table(f"{sample_dir}/documents.parquet")
    held_out = pa.array(
        [is_held_out(doc_id, 7) for doc_id in docs["doc_id"].to_pylist()]
    )
    pq.write_table(
        docs.append_column("held_out", held_out), tmp_path / "documents.parquet"
    )
    scores_df = (
        queries.document_likelihoods(spark, sample_dir)
        .filter("score < 0")
        .drop("score")
    )
    assert_matches_sql(scores_df, str(tmp_path), load_spec_sql("add_one_scores"))


def test_exported_tokens_match_full_text_encoding(spark, tiny_dir):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    doc_ids, texts = zip(
        *sql_rows(tiny_dir, "SELECT doc_id, text FROM documents ORDER BY 1"),
        strict=True,
    )
    ids = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        for text in texts
    ]
    expected = zip(
        doc_ids,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, ids),
        strict=False,
    )
    assert_same_rows(queries.token_export(spark, tiny_dir), expected)


def test_predicts_held_out_languages_without_label_leakage(spark, sample_dir, tmp_path):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    labels = {doc["doc_id"]: doc["lang"] for doc in docs}
    predictions = queries.document_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == is_held_out(row.doc_id, 4) and 0 <= row.score <= 1
        for row in predictions
    )
    assert (
        mean(row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out)
        > 0.97
    )
    assert mean(row.accepted for row in predictions) > 0.98

    masked_docs = [
        doc | {"lang": "secret"} if is_held_out(doc["doc_id"], 4) else doc
        for doc in docs
    ]
    pq.write_table(pa.Table.from_pylist(masked_docs), tmp_path / "documents.parquet")
    assert_same_rows(queries.document_languages(spark, str(tmp_path)), predictions)


def test_each_source_is_within_half_a_document_of_target(spark, sample_dir):
    sources = group_by(
        queries.source_mix(spark, sample_dir).collect(), lambda row: row.source
    ).values()
    assert sum(rows[0].target for rows in sources) == pytest.approx(
        1.5 * sum(rows[0].source_size for rows in sources)
    )
    for rows in sources:
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2
        )
        assert all(row.taken <= 2 * row.size for row in rows)
