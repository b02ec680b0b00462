"""Document language identification with support for abstention.

The classifier is trained on a bounded-size sample that Spark draws from all labelled rows. Its hyperparameters fix
the model size, so it is shipped to the executors and each full text is classified map-side, without a shuffle.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.batches import bounded_batches, set_default_arrow_batch_size
from shelfwatch.llm.subword_classifier import LanguageModel, TrainingConfig, fit
from shelfwatch.operators.groups import with_group_aggregates
from shelfwatch.sources.scratch import materialize

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_PREDICTION_SCHEMA = "lang string, score double, accepted boolean"
_BATCH_BYTES = 3 << 20


def train_language_model(
    labelled: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on only ``text`` and ``lang``, sampling at most ``max_examples`` rows and ``max_bytes`` of total text.

    The sample is roughly balanced across languages, so rare ones are represented, and is selected by a hash of the
    text, so it is deterministic. Rows are deduplicated, and those with a null language or no letters are skipped.
    If no rows remain, the model has no languages.
    """
    rows = labelled.select(
        "lang", "text", F.xxhash64("text", "lang", F.lit(config.seed)).alias("draw")
    )
    is_valid = (
        F.col("lang").isNotNull()
        & F.col("text").rlike(_LETTER)
        & (F.octet_length("text") <= config.max_bytes)
    )
    candidates = (
        rows.filter(is_valid)
        .select("lang", "draw", F.octet_length("text").alias("size"))
        .distinct()
    )
    # The hash, shifted to start at zero and scaled by the language's row count, is a proxy for rank in that language.
    with_counts = with_group_aggregates(
        materialize(candidates), ["lang"], spread_by=["draw"], peers=F.count("*")
    )
    ranked_rows = with_counts.orderBy(
        (F.col("draw") + 2.0**63) * F.col("peers"), "draw"
    ).take(config.max_examples)

    selected_hashes = []
    remaining_bytes = config.max_bytes
    for row in ranked_rows:
        if row.size <= remaining_bytes:
            selected_hashes.append(row.draw)
            remaining_bytes -= row.size
    sample_keys = labelled.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_hashes, pa.int64())})
    )
    sample = rows.join(F.broadcast(sample_keys), "draw", "left_semi").withColumn(
        "text", F.make_valid_utf8("text")
    )
    sample = sample.distinct().toArrow().sort_by("draw")
    return fit(sample["text"].to_pylist(), sample["lang"].to_pylist(), config)


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Return a struct of the most likely ``lang``, its calibrated probability ``score`` and an ``accepted`` flag.

    Texts that are null or have no letters get ``und`` with score 0 and are not accepted. The same applies to every
    text if the model has no languages. Ties go to the first language in code point order.
    """
    unknown = F.struct(
        F.lit(UNDETERMINED).alias("lang"),
        F.lit(0.0).alias("score"),
        F.lit(False).alias("accepted"),
    )
    if not model.languages:
        return unknown

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        predictions = []
        for batch in bounded_batches(
            [pa.record_batch({"text": texts})], "text", _BATCH_BYTES
        ):
            lang_indices, scores, accepted = model.predict(batch["text"])
            columns = [pa.array(model.languages).take(lang_indices), scores, accepted]
            predictions.append(
                pa.StructArray.from_arrays(columns, ["lang", "score", "accepted"])
            )
        return pa.concat_arrays(predictions)

    return F.when(text.rlike(_LETTER), predict(text)).otherwise(unknown)


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter ``docs`` to the rows whose ``text`` has an accepted prediction, preserving duplicates and all columns."""
    set_default_arrow_batch_size(docs.sparkSession)
    return docs.filter(predict_language(F.col("text"), model)["accepted"])
