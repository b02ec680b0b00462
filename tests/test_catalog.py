"""Tests for catalog loads into a Parquet store and for table maintenance."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from shelfwatch.defaults import LOAD_TIME
from shelfwatch.plans.catalog import archive, changes, queries
from shelfwatch.plans.catalog.backfill import compute_backfilled_prices
from shelfwatch.plans.catalog.load import CatalogLoad, load_batch
from shelfwatch.plans.catalog.repair import (
    merge_duplicate_products,
    repair_current_values,
)
from shelfwatch.plans.catalog.summary import rows_per_code
from shelfwatch.plans.intake.admission import (
    ConflictingInputError,
    RejectedInputError,
    admit_pages,
    admit_records,
)
from shelfwatch.plans.intake.listings import to_listings
from shelfwatch.plans.market.shares import publish_report
from shelfwatch.sources.store import Store, Table
from shelfwatch.specs import load_spec_sql
from tests.compare import assert_matches_sql, assert_same_rows, sql_rows
from tests.made_up import BASE_DATE, card, make_df, page, write_table


def assert_new_ids(ids, data_dir, table):
    ((max_id,),) = sql_rows(data_dir, f"SELECT max(id) FROM {table}")
    assert len(set(ids)) == len(ids) and min(ids) > max_id


@pytest.mark.parametrize(
    ("query", "table", "spec"),
    [
        (queries.load_new_brands, "brands", "added_brands"),
        (queries.load_new_skus, "skus", "added_skus"),
        (queries.append_history, "sku_history", "added_history"),
    ],
)
def test_inserted_rows_match_spec(spark, data_dir, query, table, spec):
    inserted_df = query(spark, data_dir)
    assert_matches_sql(
        inserted_df.drop("id", "fk_brand_id", "fk_sku_id"),
        data_dir,
        load_spec_sql(spec),
    )
    assert_new_ids(
        [row.id for row in inserted_df.select("id").collect()], data_dir, table
    )


@pytest.mark.parametrize(
    ("query", "table", "spec"),
    [
        (queries.upsert_prices, "sku_prices", "merged_prices"),
        (queries.upsert_ratings, "sku_ratings", "merged_ratings"),
    ],
)
def test_upserted_rows_match_spec(spark, data_dir, query, table, spec):
    existing_sku_ids = {
        sku_id for (sku_id,) in sql_rows(data_dir, "SELECT sku_id FROM skus")
    }

    def mask_generated_ids(row):
        if row.outcome != "inserted":
            return row
        return (
            None,
            *row[1:-2],
            row.fk_sku_id if row.sku_id in existing_sku_ids else None,
            row.outcome,
        )

    upserted = query(spark, data_dir).collect()
    expected = sql_rows(
        data_dir,
        f"WITH listings AS ({load_spec_sql('typed_listings')}) {load_spec_sql(spec)}",
    )
    assert_same_rows(map(mask_generated_ids, upserted), expected)
    assert_new_ids(
        [row.id for row in upserted if row.outcome == "inserted"], data_dir, table
    )


def fail_first_write_per_table(monkeypatch):
    """Make the first write to each table fail and return a list that records the table names in write order."""
    original_write, failed_tables = Table._write, []

    def flaky_write(table, *args):
        if table.name not in failed_tables:
            failed_tables.append(table.name)
            raise OSError("made-up outage")
        original_write(table, *args)

    monkeypatch.setattr(Table, "_write", flaky_write)
    return failed_tables


def retry_until_success(job):
    while True:
        try:
            return job()
        except OSError as error:
            assert "made-up outage" in str(error)


def test_numbering_is_deterministic_for_equal_size_records(spark, store):
    records = make_df(
        spark, "raw_listings", *({"sku_id": sku_id} for sku_id in "ABCDEFGH")
    ).repartitionByRange(8, "sku_id")
    first_result = admit_records(records, store, "first")
    for write_id in ("second", "third"):
        assert_same_rows(admit_records(records, store, write_id), first_result)


def test_rejects_conflicting_input_for_same_load_time(spark, store):
    records = make_df(spark, "raw_listings", {}, {"price": "?"})
    load_batch(records, store, LOAD_TIME)
    load_batch(records.repartition(2), store, LOAD_TIME)
    with pytest.raises(ConflictingInputError, match="Table listings"):
        load_batch(
            make_df(spark, "result_pages", {"html": page(card("B"))}),
            store,
            LOAD_TIME,
            admit=admit_pages,
        )
    with pytest.raises(ConflictingInputError, match="Table rejected_listings"):
        load_batch(
            make_df(spark, "raw_listings", {}, {"sku_id": None}), store, LOAD_TIME
        )
    assert [row.sku_id for row in store.read("sku_history").collect()] == ["A"]


# Synthetic test data: duplicates, nulls, empty strings and a deliberately unparseable price.
EDGE_CASE_RECORDS = [
    {},
    {},
    {"stars": "x"},
    {"sku_id": ""},
    {"sku_id": None},
    {"sku_id": None},
    {"price": "?"},
]


@pytest.mark.parametrize("rows", [EDGE_CASE_RECORDS, []], ids=["odd", "empty"])
def test_resubmitting_same_records_skips_writes(spark, store, monkeypatch, rows):
    first_result = admit_records(make_df(spark, "raw_listings", *rows), store, "load")
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: pytest.fail(f"{path} was written."),
    )
    assert_same_rows(
        admit_records(make_df(spark, "raw_listings", *reversed(rows)), store, "load"),
        first_result,
    )


@pytest.mark.parametrize(
    ("place", "other", "table"),
    [
        (0, {"sku_id": ""}, "listings"),
        (2, {"base_size": "x"}, "listings"),
        (4, {"price": "?"}, "rejected_listings"),
        (6, {"price": "?", "batch_id": 2}, "rejected_listings"),
    ],
)
def test_resubmitting_with_one_changed_record_raises_conflict(
    spark, store, place, other, table
):
    admit_records(make_df(spark, "raw_listings", *EDGE_CASE_RECORDS), store, "load")
    changed_df = make_df(
        spark,
        "raw_listings",
        *EDGE_CASE_RECORDS[:place],
        other,
        *EDGE_CASE_RECORDS[place + 1 :],
    )
    with pytest.raises(ConflictingInputError, match=f"Table {table} "):
        admit_records(changed_df, store, "load")


def test_strict_mode_fails_on_previously_quarantined_records(spark, store):
    records = make_df(spark, "raw_listings", {}, {"sku_id": None})
    admit_records(records, store, "load")
    with pytest.raises(RejectedInputError, match="missing_sku_id"):
        admit_records(records, store, "load", strict=True)


def test_row_counts_include_null_and_duplicate_sku_ids(spark):
    prices = [
        {"updated": LOAD_TIME},
        {"updated": LOAD_TIME},
        {"updated": None},
        {"sku_id": None, "updated": LOAD_TIME},
    ]
    rows_by_table = {
        "skus": [{}, {}],
        "sku_prices": prices,
        "sku_ratings": [],
        "sku_history": [{"sku_id": ""}],
    }
    counts = rows_per_code(
        {name: make_df(spark, name, *rows) for name, rows in rows_by_table.items()},
        LOAD_TIME,
    )
    assert_same_rows(
        counts, [("A", 2, 3, 0, 0, 2), (None, 0, 1, 0, 0, 1), ("", 0, 0, 0, 1, 0)]
    )


@pytest.mark.parametrize("child", ["sku_prices", "sku_history"])
def test_new_ids_do_not_collide_with_orphaned_foreign_keys(spark, store, child):
    orphaned_rows = [{"fk_sku_id": 10**9}, {"fk_sku_id": 2**63 - 1}]
    write_table(Path(store.root, f"{child}.parquet"), child, orphaned_rows)
    write_table(Path(store.root, "skus.parquet"), "skus", [{"fk_brand_id": 10**8}])
    load = CatalogLoad.begin(
        make_df(spark, "raw_listings", {"sku_id": "new"}), store, LOAD_TIME
    ).run(["brands", "skus"])
    (product,) = load.written("skus").collect()
    assert product.id > 10**9 and product.fk_brand_id > 10**8


def test_unresolved_foreign_key_fails_job(spark, store):
    listings = admit_records(make_df(spark, "raw_listings", {}), store, "load")
    with pytest.raises(Exception, match="No fk_brand_id found for brand Acme"):
        changes.find_new_skus(
            listings, make_df(spark, "skus"), make_df(spark, "brands")
        ).collect()
    with pytest.raises(Exception, match="No fk_sku_id found for sku_id A"):
        changes.aggregate_listed_codes(listings, make_df(spark, "skus")).collect()


def test_backfill_matches_incremental_loads(spark, awkward_dir):
    store = Store(spark, awkward_dir).sandbox()
    records = store.read("raw_listings").filter("batch_id IN (-1, 2, 3)")
    backfilled_df = compute_backfilled_prices(
        to_listings(records, "batch_id"), store.read("sku_prices"), LOAD_TIME
    )
    for batch_id in (-1, 2, 3):
        load = CatalogLoad.begin(
            records.filter(f"batch_id = {batch_id}"),
            store,
            LOAD_TIME,
            f"batch{batch_id}",
        )
        load.run(["brands", "skus", "sku_prices"])
    assert_same_rows(
        backfilled_df.drop("last_batch_id"),
        store.read("sku_prices").drop("id", "fk_sku_id"),
    )


def test_rearchiving_month_overwrites_only_its_partition(spark, store):
    def read_ids_from_parquet():
        return sorted(
            row.id
            for row in spark.read.parquet(f"{store.root}/history_archive").collect()
        )

    february = {"created": datetime(2025, 2, 1)}
    assert archive.read_archive(store).isEmpty()
    archive.archive_history(
        make_df(spark, "sku_history", {}, {}, {"historical_stars": ""}, february), store
    )
    assert read_ids_from_parquet() == [1, 3, 4]

    archive.archive_history(make_df(spark, "sku_history", february | {"id": 9}), store)
    archive.archive_history(archive.read_archive(store), store)
    assert read_ids_from_parquet() == [1, 3, 9]
    assert {
        row.created for row in archive.read_archive(store, ["2025_01"]).collect()
    } == {BASE_DATE}
    files = sorted(Path(store.root, "history_archive").rglob("*.parquet"))
    assert [file.parent.name for file in files] == [
        "year_month=2025_01",
        "year_month=2025_02",
    ]
    assert sorted(
        spark.read.parquet(folder).count()
        for folder in archive.list_backup_folders(store)
    ) == [1, 3]
