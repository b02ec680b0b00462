"""Streaming ingestion of listings from pages and raw records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.defaults import SHOP_URL
from shelfwatch.plans.intake.admission import ingest_validated_pages
from shelfwatch.plans.intake.listings import validate_records, to_listings
from shelfwatch.plans.intake.pages import parse_pages
from shelfwatch.schemas import LISTING
from shelfwatch.sources.scratch import scratch_table
from shelfwatch.sources.store import Store
from shelfwatch.streaming.job import StreamJob, append_deduplicated

_RUN_KEYS = ("keyword", "run_time")
# The contribution of each validated ``parse_pages`` row to its run's yield metrics.
_YIELD_METRIC_EXPRS = {
    "page_count": "int(coalesce(card_no, 0) = 0)",
    "barren_pages": "int(card_no IS NULL)",
    "record_count": "int(card_no IS NOT NULL)",
    "valid_records": "int(reason IS NULL)",
    "price_sum": "if(reason IS NULL, typed_price, 0)",
}


def page_extraction(
    pages: DataFrame, store: Store, shop_url: str = SHOP_URL
) -> StreamJob:
    """Ingest listings from incoming pages and maintain per-run page and record counts in ``run_yields``."""

    def write_batch(batch: DataFrame, write_id: str) -> None:
        yields_table = store.table("run_yields")
        with scratch_table(validate_records(parse_pages(batch, shop_url))) as validated:
            ingest_validated_pages(validated, store, write_id)
            existing_yields = yields_table.read(
                matching=validated.select(*_RUN_KEYS).distinct()
            )
            yields_table.upsert(
                _accumulate_run_yields(existing_yields, validated), write_id
            )

    return StreamJob("page-extraction", store, pages, write_batch)


def distinct_listings(records: DataFrame, store: Store) -> StreamJob:
    """Append typed listings to ``distinct_listings``, dropping duplicates however late they arrive."""

    def write_batch(listings: DataFrame, write_id: str) -> None:
        append_deduplicated(
            store.table("distinct_listings"), listings, LISTING.names, write_id
        )

    return StreamJob("distinct-listings", store, to_listings(records), write_batch)


def _accumulate_run_yields(
    existing_yields: DataFrame, validated: DataFrame
) -> DataFrame:
    increments = validated.selectExpr(
        *_RUN_KEYS, *(f"{expr} AS {name}" for name, expr in _YIELD_METRIC_EXPRS.items())
    )
    return (
        existing_yields.unionByName(increments)
        .groupBy(*_RUN_KEYS)
        .agg(*(F.sum(name).alias(name) for name in _YIELD_METRIC_EXPRS))
    )
