"""Training data pipeline: language identification, deduplication, decontamination, source mixing and tokenization.

Each stage takes the session, the previous stage's output and the input table directory. Every stage except the
last preserves its input schema, and an empty input produces an empty output.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py TABLES_FOLDER TOKENS_FOLDER
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.llm.decontamination import drop_contaminated
from shelfwatch.llm.language_id import drop_unidentified, train_language_model
from shelfwatch.llm.mixing import SourceMixer
from shelfwatch.llm.near_duplicates import drop_near_duplicates
from shelfwatch.llm.queries import export_tokens, read_table, standard_mix
from shelfwatch.session import build_session
from shelfwatch.sources.scratch import scratch_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop the documents it rejects.

    Texts that are null or contain no letters are always dropped. A null label does not cause a row to be dropped,
    unless all labels are null.
    """
    return drop_unidentified(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id in each cluster. Rows with a null id are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the standard source mix, emitting each row 0, 1 or 2 times. Null counts as a separate source."""
    mixer = SourceMixer(docs)
    return mixer.mixed(standard_mix(mixer))


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write every row, including repeats, as token ids and return each row's position in the token stream."""
    return export_tokens(docs, output)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result, and write the token files to ``output``."""
    docs = read_table(spark, sf_dir, "documents")
    *filters, (_, export) = STAGES
    with ExitStack() as scratch_tables:
        for _, stage in filters:
            # Release each stage's scratch table as soon as the next one is written.
            with scratch_tables.pop_all():
                docs = scratch_tables.enter_context(
                    scratch_table(stage(spark, docs, sf_dir))
                )
        return export(spark, docs, sf_dir, output)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token files")
    args = parser.parse_args()
    run(build_session(), args.tables, args.output).selectExpr(
        "count(*) AS documents", "sum(n_tokens) AS tokens"
    ).show()


if __name__ == "__main__":
    main()
