"""Fill missing fields in quarantined records from the product table so they can be reprocessed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.groups import skew_safe_join
from shelfwatch.sources.scratch import materialize

_FILL_COLUMNS = ("product", "url", "img_url")


def fill_missing_fields(records: DataFrame, skus: DataFrame) -> DataFrame:
    """Fill null SKU IDs, product names, URLs and image URLs in raw ``records``, preserving existing values.

    A missing SKU ID is looked up by URL, ignoring the query string (tracking parameters), provided the URL maps
    to exactly one SKU ID. The remaining fields are then filled from that SKU's product row with the lowest ``id``.
    """
    base_url = F.nullif(F.substring_index("url", "?", 1), F.lit("")).alias("link")
    sku_ids_by_url = (
        skus.groupBy(base_url)
        .agg(F.min("sku_id").alias("linked_code"), F.max("sku_id").alias("other_code"))
        .filter("linked_code = other_code")
    )
    first_sku_rows = skus.groupBy("sku_id").agg(
        F.min(F.struct("id", *_FILL_COLUMNS)).alias("stored")
    )

    # A unique row ID lets the joins distribute even identical records across tasks.
    with_row_ids = materialize(
        records.select(
            "*", base_url, F.monotonically_increasing_id().alias("record_no")
        )
    )
    with_sku_ids = skew_safe_join(
        with_row_ids, sku_ids_by_url, ["link"], ["record_no"]
    ).withColumn("sku_id", F.coalesce("sku_id", "linked_code"))
    enriched = skew_safe_join(with_sku_ids, first_sku_rows, ["sku_id"], ["record_no"])
    filled = enriched.withColumns(
        {name: F.coalesce(name, f"stored.{name}") for name in _FILL_COLUMNS}
    )
    return filled.select(*records.columns)
