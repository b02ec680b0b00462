"""Tests for the CLI, run in-process with the test Spark session."""

import json

import pytest

from shelfwatch.cli import main
from shelfwatch.plans.catalog.archive import read_archive
from shelfwatch.plans.intake.admission import RejectedInputError
from shelfwatch.reports import discover_queries
from tests.made_up import card, page, write_table


def run(command_line):
    main(command_line.split())


def test_list_prints_all_queries_with_descriptions(capsys):
    run("list")
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_pages_to_reports_end_to_end(spark, store, tmp_path):
    write_table(
        tmp_path / "pages/1.parquet",
        "result_pages",
        [{"html": page(card("A"), card("B", price="3,00 €"))}],
    )
    write_table(tmp_path / "records/1.parquet", "raw_listings", [{"sku_id": "C"}])

    run(
        f"load --store {store.root} --pages {tmp_path}/pages --time 2025-07-01T06:00 --summary"
    )
    run(f"publish --store {store.root} --time 2025-07-01T06:00")
    run(f"stream distinct-listings --store {store.root} --input {tmp_path}/records")
    for command in ("merge-duplicates", "compact sku_history", "compact sku_prices"):
        run(f"{command} --store {store.root} --id weekly")
    run(f"archive --store {store.root}")
    run(f"repair --store {store.root} --time 2025-07-02")
    run(f"query current_catalog --store {store.root} --output {tmp_path}/catalog")

    assert dict(
        store.read("market_share").select("sku_id", "proportion").collect()
    ) == {"A": 25, "B": 75}
    assert dict(
        spark.read.parquet(f"{tmp_path}/catalog").select("sku_id", "price").collect()
    ) == {"A": 100, "B": 300}
    assert (
        store.read("distinct_listings").count() == 1
        and read_archive(store).count() == 2
    )


def test_streaming_page_load_uses_custom_shop_url(spark, store, tmp_path):
    write_table(
        tmp_path / "pages/1.parquet", "result_pages", [{"html": page(card("A"))}]
    )
    run(
        f"stream page-load --store {store.root} --input {tmp_path}/pages --shop-url https://mine.example"
    )
    assert store.read("skus").first().url == "https://mine.example/p/A"


def test_strict_load_fails_on_corrupt_line(spark, store, tmp_path):
    (tmp_path / "1.jsonl").write_text("a made-up log line\n")
    with pytest.raises(RejectedInputError, match="corrupt"):
        run(
            f"load --store {store.root} --json-lines {tmp_path}/1.jsonl --time 2025-07-01 --strict"
        )
