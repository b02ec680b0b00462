"""Tests for source mixing, checked against a full sort of each source by sampling hash."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from shelfwatch.llm import mixing
from shelfwatch.llm.mixing import SourceMixer
from tests.brute_force import group_by
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, reference_tokenize, table

DOCS_SCHEMA = "doc_id bigint, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark):
    sizes = {"": 10, "Z": 500, "a": 90, "\U0001f375": 0, "\uffee": 300, None: 100}
    mixer = SourceMixer(
        table(
            spark,
            DOCS_SCHEMA,
            [(1, source, "w " * size) for source, size in sizes.items()],
        )
    )
    weights = mixer.repeating_weights((3, 1, 2))
    assert dict(weights.collect()) == {
        "": 3,
        "Z": 1,
        "a": 2,
        "\uffee": 3,
        "\U0001f375": 1,
        None: 2,
    }
    assert_same_rows(
        mixer.plan(weights, total_share=1.5, max_repeats=2).select("source", "target"),
        {
            "": 20.0,
            "Z": 500.0,
            "a": 180.0,
            "\uffee": 600.0,
            "\U0001f375": 0.0,
            None: 200.0,
        }.items(),
    )
    single_source_weights = table(
        spark, WEIGHTS_SCHEMA, [("a", 1.0), ("Z", None), ("unknown", 5.0)]
    )
    assert_same_rows(
        mixer.plan(single_source_weights, 9, 3)
        .filter("target > 0")
        .select("source", "target"),
        [("a", 270.0)],
    )


def test_thresholds_match_sort_based_cutoffs_and_samples_are_nested(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(mixing, "_BUCKET_BITS", 4)
    rng = random.Random(20)
    rows = [
        (n, rng.choice(["hot", "hot", "a", "b", None]), "w " * rng.randint(1, 40))
        for n in range(3_000)
    ]
    docs = table(spark, DOCS_SCHEMA, rows)
    sampling_hashes = dict(
        docs.select(
            "doc_id", F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(0)), 4)
        ).collect()
    )
    mixer, previous_copies = SourceMixer(docs), {}
    for share in (0.3, 1.3):
        decisions = mixer.decisions(
            mixer.plan(mixer.repeating_weights((3, 1, 2)), share, max_repeats=2)
        ).collect()
        for source_rows in group_by(decisions, lambda row: row.source).values():
            source_rows.sort(key=lambda row: sampling_hashes[row.doc_id])
            full_passes, remaining_budget = divmod(
                source_rows[0].target, source_rows[0].source_size
            )
            prefix_sums = [0, *accumulate(row.size for row in source_rows)]
            cutoff = min(
                range(len(prefix_sums)),
                key=lambda count: (abs(prefix_sums[count] - remaining_budget), -count),
            )
            assert [row.copies for row in source_rows] == [
                full_passes + (i < cutoff) for i in range(len(source_rows))
            ]
        assert all(
            row.copies >= previous_copies.get(row.doc_id, 0) for row in decisions
        )
        previous_copies = {row.doc_id: row.copies for row in decisions}


def test_counts_words_and_mixes_edge_case_rows_preserving_columns(spark):
    rows = [
        (n, "odd", text) for n, text in enumerate([*EDGE_CASE_TEXTS, "w " * 200_000])
    ] + [(None, None, "a b")] * 2
    docs = table(spark, DOCS_SCHEMA, rows)
    mixer = SourceMixer(docs)
    plan = mixer.plan(mixer.repeating_weights((1,)), total_share=1.8, max_repeats=2)
    decisions = mixer.decisions(plan).collect()
    expected_sizes = [
        (doc_id, len(reference_tokenize(text))) for doc_id, _, text in rows
    ]
    assert_same_rows([(row.doc_id, row.size) for row in decisions], expected_sizes)
    assert [row.copies for row in decisions if row.source is None] == [2, 2]
    assert sum({row.source: row.target for row in decisions}.values()) == pytest.approx(
        1.8 * 200_010
    )

    mixed = mixer.mixed(plan)
    assert mixed.columns == docs.columns
    assert_same_rows(
        mixed.select("doc_id"),
        [(row.doc_id,) for row in decisions for _ in range(row.copies)],
    )


def test_empty_input_returns_empty_mix(spark):
    mixer = SourceMixer(table(spark, DOCS_SCHEMA, []))
    assert not mixer.mixed(mixer.plan(mixer.repeating_weights((1,)), 1.5, 2)).collect()
