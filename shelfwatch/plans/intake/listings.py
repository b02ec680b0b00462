"""Validate scraped text records and convert them to typed listings.

A record is valid if none of its required columns is null and its price, review count and timestamp can be
parsed. All other columns are passed through unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.listing_text import price_digits, review_count, run_time
from shelfwatch.schemas import LISTING

REQUIRED_COLUMNS = (
    "keyword",
    "sku_id",
    "brand",
    "product",
    "price",
    "create_time",
    "url",
    "img_url",
    "data_source",
)

_REJECTION_REASON_SQL = f"""
    CASE {" ".join(f"WHEN {name} IS NULL THEN 'missing_{name}'" for name in REQUIRED_COLUMNS)}
         WHEN typed_price IS NULL THEN 'bad_price'
         WHEN typed_ratings IS NULL AND ratings IS NOT NULL THEN 'bad_ratings'
         WHEN created IS NULL THEN 'bad_create_time'
    END"""

_TYPED_COLUMN_EXPRS = {
    "price": "typed_price AS price",
    "ratings": "typed_ratings AS ratings",
    "year_month": "replace(left(create_time, 7), '-', '_') AS year_month",
}
# SQL expressions that select the listing columns from the output of ``validate_records``.
LISTING_COLUMNS = tuple(_TYPED_COLUMN_EXPRS.get(name, name) for name in LISTING.names)


def validate_records(records: DataFrame) -> DataFrame:
    """Add ``typed_price``, ``typed_ratings``, ``created`` and the first rejection ``reason``, if any."""
    parsed_fields = F.struct(
        price_digits("price").alias("typed_price"),
        review_count(F.col("ratings")).alias("typed_ratings"),
        run_time(F.col("create_time")).alias("created"),
    )
    # With plain columns, predicate pushdown would copy the parsing into any later filter on reason and run it twice.
    return records.select("*", F.inline(F.array(parsed_fields))).withColumn(
        "reason", F.expr(_REJECTION_REASON_SQL)
    )


def to_listings(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the valid records as typed listings, with ``passthrough_cols`` first. Duplicates are preserved."""
    return validated_to_listings(validate_records(records), *passthrough_cols)


def validated_to_listings(validated: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert the valid rows from ``validate_records`` to typed listings, as in ``to_listings``."""
    return validated.filter("reason IS NULL").selectExpr(
        *passthrough_cols, *LISTING_COLUMNS
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the records that ``to_listings`` filters out, unchanged, each with its rejection ``reason``."""
    return (
        validate_records(records)
        .filter("reason IS NOT NULL")
        .select(*records.columns, "reason")
    )
