"""Ingest input into a store: valid rows go to ``listings``, and invalid rows are quarantined with a reason.

Writes are idempotent per ``write_id``: retrying with the same input adds nothing, and reusing the id for different
input fails. In ``strict`` mode, any quarantined row fails the job before listings are written.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.defaults import SHOP_URL
from shelfwatch.operators.groups import content_digest, union_by_name
from shelfwatch.operators.sizes import repartition_small_input
from shelfwatch.plans.intake.landing import classify_lines
from shelfwatch.plans.intake.listings import (
    LISTING_COLUMNS,
    validate_records,
    validated_to_listings,
)
from shelfwatch.plans.intake.pages import parse_pages, get_rejected_pages
from shelfwatch.schemas import LISTING
from shelfwatch.sources.scratch import scratch_table
from shelfwatch.sources.store import Store, Table


class RejectedInputError(ValueError):
    """Raised when a job in strict mode encounters invalid input."""


class ConflictingInputError(ValueError):
    """Raised when a write id, such as a load timestamp, was already used for different input."""


def write_to_quarantine(
    rejected: DataFrame, table: Table, write_id: str, strict: bool = False
) -> None:
    """Append rejected rows, each with its ``reason``, to a quarantine table."""
    table.append(rejected, write_id)
    if strict and (example := table.written_by(write_id).select("reason").first()):
        raise RejectedInputError(
            f"Input was rejected, for instance as {example.reason}; see table {table.name}."
        )


def admit_records(
    records: DataFrame, store: Store, write_id: str, strict: bool = False
) -> DataFrame:
    """Ingest scraped text records and return the listings that were written."""
    listings_table = store.table("listings")
    quarantine_table = store.table("rejected_listings")
    validated = validate_records(repartition_small_input(records))
    if _is_already_ingested(validated, listings_table, quarantine_table, write_id):
        # This writes nothing, but a strict job still fails if the first attempt quarantined any rows.
        write_to_quarantine(
            validated.filter("reason IS NOT NULL"), quarantine_table, write_id, strict
        )
        return listings_table.written_by(write_id)
    with scratch_table(validated, fixed_order=True) as staged:
        return ingest_validated_records(staged, store, write_id, strict)


def ingest_validated_records(
    validated: DataFrame, store: Store, write_id: str, strict: bool = False
) -> DataFrame:
    """Ingest the output of ``validate_records`` and return the listings that were written."""
    rejected = validated.filter("reason IS NOT NULL")
    return _ingest(
        validated_to_listings(validated),
        store,
        write_id,
        strict,
        rejected_listings=rejected,
    )


def admit_pages(
    pages: DataFrame,
    store: Store,
    write_id: str,
    strict: bool = False,
    shop_url: str = SHOP_URL,
) -> DataFrame:
    """Ingest records from saved result pages and return the listings that were written."""
    with scratch_table(
        validate_records(parse_pages(pages, shop_url)), fixed_order=True
    ) as validated:
        return ingest_validated_pages(validated, store, write_id, strict)


def ingest_validated_pages(
    validated: DataFrame, store: Store, write_id: str, strict: bool = False
) -> DataFrame:
    """Ingest the output of ``parse_pages`` followed by ``validate_records``, and return the listings written."""
    rejected_by_table = {
        "rejected_pages": get_rejected_pages(validated),
        "rejected_cards": validated.filter(
            "card_no IS NOT NULL AND reason IS NOT NULL"
        ),
    }
    return _ingest(
        validated_to_listings(validated), store, write_id, strict, **rejected_by_table
    )


def admit_lines(
    lines: DataFrame, store: Store, write_id: str, strict: bool = False
) -> DataFrame:
    """Ingest lines from JSON landing files and return the listings that were written."""
    with scratch_table(classify_lines(lines), fixed_order=True) as classified:
        return ingest_classified_lines(classified, store, write_id, strict)


def ingest_classified_lines(
    classified: DataFrame, store: Store, write_id: str, strict: bool = False
) -> DataFrame:
    """Ingest the output of ``classify_lines`` and return the listings that were written."""
    rejected = classified.filter("status IN ('corrupt', 'invalid')")
    return _ingest(
        classified.filter("status = 'valid'"),
        store,
        write_id,
        strict,
        rejected_lines=rejected,
    )


def _ingest(
    listings: DataFrame,
    store: Store,
    write_id: str,
    strict: bool,
    **rejected_by_table: DataFrame,
) -> DataFrame:
    """Write rejected rows, then listings. A unique ``listing_no`` lets later steps spread duplicates across tasks."""
    listings_table = store.table("listings")
    _require_same_rows(listings_table, listings.select(*LISTING.names), write_id)
    for name, rejected in rejected_by_table.items():
        quarantine_table = store.table(name)
        _require_same_rows(
            quarantine_table, rejected.select(*quarantine_table.schema.names), write_id
        )
        write_to_quarantine(rejected, quarantine_table, write_id, strict)
    listings_table.append(
        listings.withColumn("listing_no", F.monotonically_increasing_id()), write_id
    )
    return listings_table.written_by(write_id)


def _is_already_ingested(
    validated: DataFrame, listings_table: Table, quarantine_table: Table, write_id: str
) -> bool:
    """Return whether both tables have the write and together contain exactly the ``validated`` records.

    The comparison uses the combined columns of both tables, with each record populating those of its target table.
    The input is scanned once and is not materialized.
    """
    if not (
        listings_table.has_write(write_id) and quarantine_table.has_write(write_id)
    ):
        return False
    is_valid = F.isnull("reason")
    rejected_aliases = {
        name: f"rejected_{name}" for name in quarantine_table.schema.names
    }
    incoming = validated.select(
        *(
            F.when(is_valid, F.expr(expr)).alias(name)
            for name, expr in zip(LISTING.names, LISTING_COLUMNS, strict=True)
        ),
        *(
            F.when(~is_valid, F.col(name)).alias(alias)
            for name, alias in rejected_aliases.items()
        ),
    )
    existing = union_by_name(
        [
            listings_table.written_by(write_id),
            quarantine_table.written_by(write_id).withColumnsRenamed(rejected_aliases),
        ]
    )
    return content_digest(incoming) == content_digest(
        existing.select(*incoming.columns)
    )


def _require_same_rows(table: Table, incoming: DataFrame, write_id: str) -> None:
    """Raise if ``write_id`` was already used for different rows, since only an identical retry is safe to skip."""
    if not table.has_write(write_id):
        return
    if content_digest(incoming) != content_digest(
        table.written_by(write_id).select(*incoming.columns)
    ):
        raise ConflictingInputError(
            f"Table {table.name} has other rows under the write {write_id!r}. Give this input its own time or id."
        )
