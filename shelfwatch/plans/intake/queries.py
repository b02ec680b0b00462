"""Intake jobs that run on a data directory. Writes go to a sandbox, leaving the directory unchanged."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.plans.intake import admission, landing, listings, pages, recovery
from shelfwatch.sources.inputs import read_landing_folder
from shelfwatch.sources.scratch import materialize
from shelfwatch.sources.store import Store

_WRITE_ID = "intake"


def typed_listings(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Convert valid raw records to typed listings. Invalid records are quarantined, or fail the job if ``strict``."""
    store = Store(spark, data_dir).sandbox()
    records = store.read("raw_listings")
    admission.write_to_quarantine(
        listings.get_rejected_records(records),
        store.table("rejected_listings"),
        _WRITE_ID,
        strict,
    )
    return listings.to_listings(records)


def rejected_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw records that fail validation and return them with their rejection reasons."""
    store = Store(spark, data_dir).sandbox()
    table = store.table("rejected_listings")
    admission.write_to_quarantine(
        listings.get_rejected_records(store.read("raw_listings")), table, _WRITE_ID
    )
    return table.written_by(_WRITE_ID)


def recover_rejected_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing fields in rejected records from the product table and ingest those that become valid."""
    store = Store(spark, data_dir).sandbox()
    rejected = listings.get_rejected_records(
        store.read("raw_listings")
    ).withColumnRenamed("reason", "first_reason")
    validated = materialize(
        listings.validate_records(
            recovery.fill_missing_fields(rejected, store.read("skus"))
        )
    )
    admission.ingest_validated_records(validated, store, "recovery")
    typed_columns = {
        "price": "typed_price",
        "ratings": "typed_ratings",
        "created": "created",
    }
    return validated.withColumnsRenamed({"reason": "remaining_reason"}).selectExpr(
        *(
            "batch_id",
            "first_reason AS reason",
            "remaining_reason",
            "sku_id",
            "product",
            "url",
            "img_url",
        ),
        *(
            f"if(remaining_reason IS NULL, {source}, NULL) AS {name}"
            for name, source in typed_columns.items()
        ),
    )


def ingest_landing_files(
    spark: SparkSession, data_dir: str, landing_folder: str | None = None
) -> DataFrame:
    """Ingest landed JSON lines into the listing table and return the outcome of each line.

    Lines are read from the files in ``landing_folder`` if given, otherwise from the ``landing_lines`` table.
    """
    store = Store(spark, data_dir).sandbox()
    lines = (
        read_landing_folder(spark, landing_folder)
        if landing_folder
        else store.read("landing_lines")
    )
    classified = materialize(landing.classify_lines(lines))
    admission.ingest_classified_lines(classified, store, _WRITE_ID)
    return classified.drop("reason", "json_text", "file")


def extract_listing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one raw text record per product title on the saved pages, quarantining pages that yield no records."""
    store = Store(spark, data_dir).sandbox()
    parsed_pages = materialize(pages.parse_pages(store.read("result_pages")))
    admission.write_to_quarantine(
        pages.get_rejected_pages(parsed_pages), store.table("rejected_pages"), _WRITE_ID
    )
    return pages.get_parsed_records(parsed_pages)


def extract_product_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one raw text record per product card, parsing cards independently to avoid misaligned values."""
    return pages.extract_card_records(Store(spark, data_dir).read("result_pages"))


def page_alignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page has matching numbers of titles, prices, images and other card elements."""
    return pages.check_list_alignment(Store(spark, data_dir).read("result_pages"))


def brand_facet_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brand facet labels of each saved page, flagging the selected label."""
    return pages.extract_facet_labels(Store(spark, data_dir).read("result_pages"))


def brand_facet_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per run, the share of available brands captured and the number of partially loaded pages."""
    return pages.compute_facet_coverage(Store(spark, data_dir).read("result_pages"))
