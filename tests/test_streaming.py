"""Check that streaming output matches the batch SQL result regardless of batching, input order and restarts."""

import os
import random
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfwatch.defaults import SHOP_URL
from shelfwatch.sources.inputs import read_stream, stream_landing_folder
from shelfwatch.sources.store import DailyTable, Store
from shelfwatch.specs import load_spec_sql
from shelfwatch.streaming import catalog, intake, market, prices
from shelfwatch.streaming.job import StreamJob
from shelfwatch.streaming.queries import stream_scrape_load
from tests.compare import assert_matches_sql, assert_same_rows, sql_rows
from tests.made_up import card, json_line, page, write_table


def run_with_crash_recovery(spark, build_job, table, data_dir, tmp_path):
    """Stream the table's rows in random order as three files and return the output store.

    The job crashes once after writing a micro-batch but before committing it to the checkpoint, then restarts.
    """
    store = Store(spark, tmp_path / "store", parent=Store(spark, data_dir))
    landing_dir = tmp_path / "landing"
    rows = pq.read_table(Path(data_dir, f"{table}.parquet"))
    shuffled_indices = random.Random(5).sample(range(len(rows)), len(rows))
    landing_dir.mkdir()

    def write_input_file(part):
        pq.write_table(
            rows.take(shuffled_indices[part::3]), landing_dir / f"{part}.parquet"
        )

    def create_job():
        return build_job(
            read_stream(spark, landing_dir, table, files_per_batch=1), store
        )

    def write_then_crash(batch_df, write_id):
        initial_job.write(batch_df, write_id)
        if write_id.endswith("-1"):
            raise OSError("made-up crash")

    write_input_file(0)
    write_input_file(1)
    initial_job = create_job()
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        StreamJob(initial_job.name, store, initial_job.rows, write_then_crash).run()
    write_input_file(2)
    os.utime(landing_dir / "2.parquet", (1e9, 1e9))
    create_job().run()
    create_job().run()
    return store


@pytest.mark.parametrize(
    ("build_job", "table", "spec"),
    [
        (intake.distinct_listings, "distinct_listings", "stream_distinct_listings"),
        (prices.price_drop_alerts, "price_drop_alerts", "stream_price_drop_alerts"),
        (prices.price_tracker, "tracked_prices", "stream_price_tracker"),
        (
            market.daily_keyword_stats,
            "daily_keyword_stats",
            "stream_daily_keyword_stats",
        ),
        (market.market_share, "live_market_share", "stream_market_share"),
    ],
)
def test_record_streams_match_sql_spec_after_crash(
    spark, awkward_dir, tmp_path, build_job, table, spec
):
    store = run_with_crash_recovery(
        spark, build_job, "raw_listings", awkward_dir, tmp_path
    )
    assert_matches_sql(store.read(table), awkward_dir, load_spec_sql(spec))


def test_pages_and_json_lines_stream_into_same_catalog(spark, store, tmp_path):
    write_table(
        tmp_path / "pages/1.parquet",
        "result_pages",
        [{"html": page(card("A"), card("B"))}],
    )
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines/7.jsonl").write_text(
        "\n".join([json_line(', "Price": "0,75"'), "", "a made-up log line"])
    )

    catalog.landing_load(stream_landing_folder(spark, tmp_path / "lines"), store).run()
    catalog.page_load(
        read_stream(spark, tmp_path / "pages", "result_pages"), store
    ).run()

    assert dict(store.read("sku_prices").select("sku_id", "price").collect()) == {
        "A": 75,
        "B": 100,
    }
    assert store.read("rejected_lines").drop("json_text").collect() == [
        (7, 3, "corrupt", "7.jsonl")
    ]


def test_page_stream_matches_sql_spec_after_crash(spark, awkward_dir, tmp_path):
    store = run_with_crash_recovery(
        spark, intake.page_extraction, "result_pages", awkward_dir, tmp_path
    )
    yields_sql = load_spec_sql("stream_page_extraction")
    assert_matches_sql(store.read("run_yields"), awkward_dir, yields_sql)
    totals_sql = f"SELECT sum(valid_records), sum(record_count - valid_records), sum(barren_pages) FROM ({yields_sql})"
    row_counts = tuple(
        df.count()
        for df in store.read_all("listings", "rejected_cards", "rejected_pages")
    )
    assert [row_counts] == sql_rows(awkward_dir, totals_sql)


def test_running_job_processes_new_files(spark, store, tmp_path):
    write_table(tmp_path / "landing/1.parquet", "raw_listings", [{}])
    query = prices.price_tracker(
        read_stream(spark, tmp_path / "landing", "raw_listings"), store
    ).start("1 second")
    try:
        query.processAllAvailable()
        write_table(
            tmp_path / "2.parquet",
            "raw_listings",
            [{"price": "0,50", "create_time": "2025-05-01 00:00:00"}],
        )
        (tmp_path / "2.parquet").rename(tmp_path / "landing/2.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert store.read("tracked_prices").select(
        "price", "previous_price", "listing_count"
    ).collect() == [(50, 100, 2)]


def test_scrape_load_uses_caller_shop_url_for_new_products(spark, awkward_dir):
    expected_sql = f"""
        WITH records AS MATERIALIZED ({load_spec_sql("extract_listing_records")}), listings AS ({load_spec_sql("valid_listings")})
        SELECT *, (SELECT count(*) FROM (SELECT sku_id FROM sku_history UNION ALL SELECT sku_id FROM listings) seen
                   WHERE seen.sku_id = l.sku_id),
               (SELECT arg_min(url, id) FROM skus WHERE sku_id = l.sku_id)
        FROM ({load_spec_sql("latest_values")}) l"""
    actual_rows = stream_scrape_load(spark, awkward_dir).collect()
    rows_with_existing_urls = [
        (row.sku_id, *row[4:], None if row.is_new else row.url) for row in actual_rows
    ]
    assert_same_rows(rows_with_existing_urls, sql_rows(awkward_dir, expected_sql))
    assert all(
        row.has_shop_url == row.is_new and not row.url.startswith(SHOP_URL)
        for row in actual_rows
    )


def deliver_batch(build_job, store, landing_dir, batch_name, records):
    write_table(landing_dir / f"{batch_name}.parquet", "raw_listings", records)
    build_job(read_stream(store.spark, landing_dir, "raw_listings"), store).run()


@pytest.mark.parametrize(
    "build_job", [catalog.catalog_load, prices.price_tracker, market.market_share]
)
def test_small_batch_does_not_rewrite_large_store(store, tmp_path, build_job):
    def count_rows_on_disk():
        return sum(
            pq.read_metadata(file).num_rows
            for file in Path(store.root).rglob("part-*.parquet")
        )

    records = [
        {"sku_id": str(n), "keyword": str(n // 50), "ratings": "1"}
        for n in range(5_000)
    ]
    deliver_batch(build_job, store, tmp_path / "landing", "large", records)
    initial_count = count_rows_on_disk()
    deliver_batch(
        build_job,
        store,
        tmp_path / "landing",
        "small",
        [record | {"price": "9,00"} for record in records[:5]],
    )
    assert 5 <= count_rows_on_disk() - initial_count <= 50


def test_late_listings_read_only_matching_day_partitions(store, tmp_path, monkeypatch):
    records = [
        {"create_time": f"{date(2025, 4, day)} 10:00:00"} for day in range(1, 21)
    ]
    deliver_batch(
        intake.distinct_listings, store, tmp_path / "landing", "first", records
    )
    scanned_paths = []
    read_paths = DailyTable.read_paths
    monkeypatch.setattr(
        DailyTable,
        "read_paths",
        lambda table, paths: scanned_paths.extend(paths) or read_paths(table, paths),
    )
    deliver_batch(
        intake.distinct_listings,
        store,
        tmp_path / "landing",
        "late",
        [records[2], records[19] | {"sku_id": "B"}],
    )

    assert sorted(Path(path).parent.name for path in scanned_paths) == [
        "day=2025-04-03",
        "day=2025-04-20",
    ]
    assert store.read("distinct_listings").count() == 21


def test_stream_skips_no_files_after_checkpoint_reset(store, tmp_path):
    deliver_batch(catalog.catalog_load, store, tmp_path / "old", "1", [{}])
    shutil.rmtree(Path(store.root, "_streams"))
    deliver_batch(catalog.catalog_load, store, tmp_path / "new", "1", [{"sku_id": "B"}])
    assert sorted(row.sku_id for row in store.read("sku_history").collect()) == [
        "A",
        "B",
    ]
