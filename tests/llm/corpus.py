"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "?!",
    "A",
    "É é\xa0É\u2028\x1c\x00 \U0001f375",
    "x" * 3_000,
]

# Column names that the operators use internally.
_CONFLICTING_COLUMN_NAMES = (
    "id row key draw size count copies class_id digest weight words start part score rank shard payload host path "
    "rule verdict target threshold passes text_hash tie_break held_out event origin odd.name"
)


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``rows``, with extra columns whose names collide with the operators' internal ones."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in _CONFLICTING_COLUMN_NAMES.split()
            if name not in struct_type.names
        }
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, "doc_id bigint, text string", rows)


def random_words(
    rng: random.Random, count: int, vocabulary: int = 100_000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random insertions, deletions or substitutions."""
    words = list(words)
    for _ in range(num_edits):
        position, (num_deleted, num_inserted) = rng.randrange(
            len(words) + 1
        ), rng.choice([(0, 1), (1, 0), (1, 1)])
        words[position : position + num_deleted] = random_words(rng, num_inserted)
    return words


def reference_tokenize(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())
