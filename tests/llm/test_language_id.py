"""Tests for language identification on held-out texts. The small tests use synthetic languages."""

import random
from itertools import compress
from statistics import mean

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfwatch.llm import language_id
from shelfwatch.llm.language_id import (
    drop_unidentified,
    predict_language,
    train_language_model,
)
from shelfwatch.llm.subword_classifier import TrainingConfig, subword_buckets
from tests.compare import assert_same_rows
from tests.llm.corpus import table

LABELLED_SCHEMA = "lang string, text string"
SYLLABLES = {
    "aa": "ka ki ko ma mi ta",
    "bb": "ma mi ta lu lé ru",
    "cc": "ta ru sch ö ber ung",
}


def generate_text(rng, lang, num_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def collect_predictions(spark, model, rows):
    predictions = table(spark, LABELLED_SCHEMA, rows).select(
        predict_language(F.col("text"), model)
    )
    return [row[0] for row in predictions.collect()]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(17)
    rows = [
        (lang, generate_text(rng, lang, rng.randint(1, 60)))
        for lang in ["aa"] * 900 + ["bb", "cc"] * 200
    ]
    rows += [(None, "ka"), ("dd", None), ("dd", "12")]
    return train_language_model(
        table(spark, LABELLED_SCHEMA, rows), TrainingConfig(max_examples=600)
    )


def test_scores_are_calibrated_and_rejection_improves_precision(spark, model):
    rng = random.Random(18)
    rows = [
        (lang, generate_text(rng, lang, rng.choice([1, 1, 2, 5, 30])))
        for lang in [*SYLLABLES] * 500
    ]
    predictions = collect_predictions(spark, model, rows)
    is_correct = [
        prediction.lang == lang
        for (lang, _), prediction in zip(rows, predictions, strict=True)
    ]
    assert mean(is_correct) > 0.85
    assert mean(prediction.score for prediction in predictions) == pytest.approx(
        mean(is_correct), abs=0.06
    )
    assert mean(
        compress(is_correct, (prediction.accepted for prediction in predictions))
    ) > mean(is_correct)


def test_predicts_from_full_text_and_rejects_unknown_languages(spark, model):
    rng = random.Random(19)
    long_text = (
        generate_text(rng, "aa", 2_000) + " " + generate_text(rng, "cc", 100_000)
    )
    texts = [
        long_text,
        "Привет, как дела сегодня",
        "qqq xxx zzz",
        None,
        "",
        "12 €\U0001f375",
    ]
    mostly_cc, unknown_lang, noise, *non_alphabetic = collect_predictions(
        spark, model, [(None, text) for text in texts]
    )
    assert mostly_cc.lang == "cc" and mostly_cc.accepted
    assert (
        unknown_lang.lang in model.languages == ("aa", "bb", "cc")
        and not unknown_lang.accepted
        and not noise.accepted
    )
    assert non_alphabetic == [("und", 0.0, False)] * 3

    docs = table(
        spark,
        LABELLED_SCHEMA,
        [(None, text) for text in [*texts[1:], "kako kika koki", "kako kika koki"]],
    )
    identified_docs = drop_unidentified(docs, model)
    assert identified_docs.columns == docs.columns
    assert_same_rows(identified_docs.select("text"), [("kako kika koki",)] * 2)


def test_training_sample_is_bounded_balanced_and_order_independent(spark, monkeypatch):
    monkeypatch.setattr(
        language_id,
        "fit",
        lambda texts, labels, training: list(zip(labels, texts, strict=True)),
    )
    rows = [("aa", f"ka{n:03d}") for n in range(500)] + [("bb", "lulul")] * 50
    sample = train_language_model(
        table(spark, LABELLED_SCHEMA, rows), TrainingConfig(max_examples=10)
    )
    assert len(sample) == 10 and sample.count(("bb", "lulul")) == 1
    assert (
        train_language_model(
            table(spark, LABELLED_SCHEMA, rows[::-1]), TrainingConfig(max_examples=10)
        )
        == sample
    )
    assert (
        len(
            train_language_model(
                table(spark, LABELLED_SCHEMA, rows), TrainingConfig(max_bytes=22)
            )
        )
        == 4
    )


def test_handles_single_row_and_empty_training_sets(spark):
    single_row_model, empty_model = (
        train_language_model(table(spark, LABELLED_SCHEMA, rows))
        for rows in ([("aa", "ka")], [])
    )
    assert collect_predictions(spark, single_row_model, [(None, "ka")]) == [
        ("aa", 1.0, True)
    ]
    assert collect_predictions(spark, empty_model, [(None, "ka")]) == [
        ("und", 0.0, False)
    ]
    assert not drop_unidentified(
        table(spark, LABELLED_SCHEMA, []), single_row_model
    ).collect()


def test_subword_buckets_cover_ngrams_of_one_to_four_bytes():
    buckets, offsets = subword_buckets(pa.array(["a", "aba"]), hash_bits=24)
    ngrams = [
        word[i : i + n]
        for word in (" a ", " aba ")
        for n in range(1, 5)
        for i in range(len(word) - n + 1)
    ]
    assert offsets.tolist() == [0, 6, 20]
    assert (
        len(set(ngrams))
        == len(set(buckets))
        == len(set(zip(ngrams, buckets, strict=True)))
    )
