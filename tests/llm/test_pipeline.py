"""Tests for each stage of the corpus pipeline. Injected documents are synthetic, derived from the sample data."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from shelfwatch.llm.queries import read_table
from shelfwatch.llm.token_store import read_tokens
from shelfwatch.sources.scratch import materialize
from shelfwatch.specs import load_spec_sql
from tests.compare import sql_rows


def test_each_stage_filters_expected_documents(spark, tiny_dir):
    clean_sql = f"SELECT doc_id FROM ({load_spec_sql('benchmark_contamination')}) WHERE NOT contaminated"
    clean_ids = {doc_id for (doc_id,) in sql_rows(tiny_dir, clean_sql)}
    sample_df = read_table(spark, tiny_dir, "documents")
    words = max(sample_df.collect(), key=lambda row: len(row.text)).text.split()[::-1]
    benchmark_text = read_table(spark, tiny_dir, "benchmark").first().text
    texts = [None, "", "1 2 3", "你好 世界"]
    texts += map(
        " ".join,
        [words[:300], words[:300], words[3:300], [*words[300:600], benchmark_text]],
    )
    injected_df = spark.createDataFrame(
        [(n, text, None, None, None) for n, text in enumerate(texts, 9_000)],
        sample_df.schema,
    )

    docs_df, id_counts = (
        sample_df.union(injected_df).withColumn("row", F.lit("extra")),
        {},
    )
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == [*sample_df.dtypes, ("row", "string")]
        docs_df = materialize(stage(spark, docs_df, tiny_dir))
        id_counts[name] = Counter(
            row.doc_id for row in docs_df.select("doc_id").collect()
        )

    assert {doc_id for doc_id in id_counts["language_id"] if doc_id >= 9_000} == {
        9_004,
        9_005,
        9_006,
        9_007,
    }
    assert {row.doc_id for row in sample_df.filter("n_chars > 300").collect()} <= set(
        id_counts["language_id"]
    )
    assert {doc_id for doc_id in id_counts["near_dedup"] if doc_id >= 9_000} == {
        9_004,
        9_007,
    }
    assert set(id_counts["decontamination"]) == set(id_counts["near_dedup"]) & (
        clean_ids | {9_004}
    )
    assert set(id_counts["mixing"]) < set(id_counts["decontamination"]) and set(
        id_counts["mixing"].values()
    ) == {1, 2}
    assert id_counts["token_output"] == id_counts["mixing"]


def test_empty_corpus_writes_empty_token_store(spark, tiny_dir, tmp_path):
    for name in ("documents", "benchmark"):
        schema = pq.read_table(f"{tiny_dir}/{name}.parquet").schema
        pq.write_table(pa.Table.from_pylist([], schema), tmp_path / f"{name}.parquet")
    assert not corpus_pipeline.run(
        spark, str(tmp_path), output=f"{tmp_path}/tokens"
    ).collect()
    assert not read_tokens(spark, f"{tmp_path}/tokens").collect()
