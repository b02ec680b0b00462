"""Tests for the Parquet table store and scratch tables."""

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelfwatch.sources.scratch import materialize, scratch_table, get_checkpoint_folder
from shelfwatch.sources.store import Store, Table
from tests.made_up import BASE_DATE, make_df, write_table


def brands(spark, *brand_names):
    return make_df(spark, "brands", *({"brand": name} for name in brand_names))


def names(df):
    return sorted(row.brand for row in df.collect())


def test_writes_build_on_seed_file_and_are_idempotent(spark, store):
    write_table(Path(store.root, "brands.parquet"), "brands", [{"brand": "a"}])
    table = store.table("brands")
    table.append(brands(spark, "b"), "one")
    table.append(brands(spark, "again"), "one")
    table.replace(table.read().filter("brand = 'b'"), "two")
    table.append(brands(spark, "c"), "three")

    assert names(Store(spark, store.root).read("brands")) == ["b", "c"]
    assert names(table.read(before="one")) == ["a"]
    assert names(table.read_after("one")) == ["a", "b"]
    assert names(table.written_by("three")) == ["c"]


def test_failed_write_is_not_committed_and_can_be_retried(spark, store):
    table = store.table("brands")
    failing_df = brands(spark, "a", "b").withColumn(
        "brand", F.expr("if(id = 2, raise_error('broken'), brand)")
    )
    with pytest.raises(Exception, match="broken"):
        table.append(failing_df, "one")
    assert not table.has_write("one") and table.read().isEmpty()

    table.append(brands(spark, "a", "b"), "one")
    assert names(table.read()) == ["a", "b"]


def test_write_fails_on_concurrent_commit(spark, store, monkeypatch):
    table = store.table("brands")

    def list_commits_then_inject_write():
        monkeypatch.undo()
        commits = table.commits()
        Table(store, "brands").append(brands(spark, "other"), "other")
        return commits

    monkeypatch.setattr(table, "commits", list_commits_then_inject_write)
    with pytest.raises(RuntimeError, match="Another job"):
        table.replace(brands(spark, "mine"), "mine")
    assert names(table.read()) == ["other"]


def test_sandbox_writes_do_not_modify_parent_store(spark, store):
    store.table("brands").append(brands(spark, "a"), "one")
    sandbox = store.sandbox()
    sandbox.table("brands").append(brands(spark, "b"), "one")
    assert names(sandbox.read("brands")) == ["a", "b"]
    assert names(store.read("brands")) == ["a"]


def test_compaction_preserves_rows_and_superseded_files(spark, store):
    table = store.table("brands")
    for name in "abc":
        table.append(brands(spark, name), name)
    original_paths = table.paths()
    table.compact("compact")
    assert names(table.read()) == ["a", "b", "c"] and len(table.paths()) == 1
    assert table.superseded_paths() == original_paths and all(
        Path(path).exists() for path in original_paths
    )


def test_last_appended_skips_empty_writes(spark, store):
    table = store.table("brands")
    for write_id, brand_names in {"one": ["a"], "two": ["b"], "three": []}.items():
        table.append(brands(spark, *brand_names), write_id)
    assert names(table.last_appended()) == ["b"]
    assert table.last_appended(before="two") is None


def test_upserts_replace_rows_by_key_and_compact_earlier_upserts(
    spark, store, monkeypatch
):
    monkeypatch.setattr("shelfwatch.sources.store._MARKERS_PER_FOLDER", 6)
    write_table(
        Path(store.root, "sku_prices.parquet"), "sku_prices", [{"price": 0}] * 3
    )
    table = store.table("sku_prices")
    expected = {1: 0, 2: 0, 3: 0}
    for write_number in range(1, 19):
        changes = {
            2 + write_number % 5: write_number,
            100 + write_number: -write_number,
        }
        rows = ({"id": id_, "price": price} for id_, price in changes.items())
        table.upsert(make_df(spark, "sku_prices", *rows), f"write{write_number}")
        expected |= changes

    assert sorted(table.read().select("id", "price").collect()) == sorted(
        expected.items()
    )
    assert len(table.paths()) == 4 and len(table.superseded_paths()) == 15
    assert dict(table.read_after("write1").select("id", "price").collect()) == {
        1: 0,
        2: 0,
        3: 1,
        101: -1,
    }
    assert table.read(matching=spark.range(2, 3)).select("id", "price").collect() == [
        (2, 15)
    ]
    sandbox_table = store.sandbox().table("sku_prices")
    sandbox_table.upsert(make_df(spark, "sku_prices", {"id": 2, "price": 7}), "write1")
    assert dict(sandbox_table.read().select("id", "price").collect()) == expected | {
        2: 7
    }


def test_daily_table_is_compacted_per_partition(spark, store):
    table = store.table("distinct_listings")
    next_day_row = {"created": BASE_DATE + timedelta(days=1)}
    table.append(make_df(spark, "listings", {}, next_day_row), "one")
    table.append(make_df(spark, "listings", next_day_row), "two")
    original_paths = table.paths()
    table.compact("compact")
    assert (
        table.read().count() == 3 and table.read_days([BASE_DATE.date()]).count() == 1
    )
    assert len(table.paths()) == 2 and table.superseded_paths() == original_paths


def test_missing_table_and_invalid_write_id_raise(spark, store):
    with pytest.raises(FileNotFoundError, match="no table brands"):
        store.read("brands")
    with pytest.raises(ValueError, match="write id"):
        store.table("brands").append(brands(spark, "a"), "../elsewhere")


def test_scratch_tables_use_checkpoint_folder_and_are_cleaned_up(spark):
    assert all(
        get_checkpoint_folder(spark) in file
        for file in materialize(spark.range(3)).inputFiles()
    )
    with scratch_table(spark.range(3)) as scratch_df:
        file = Path(scratch_df.inputFiles()[0].removeprefix("file:"))
        assert scratch_df.count() == 3 and file.exists()
    assert not file.exists()


def test_cluster_requires_checkpoint_dir():
    def make_cluster_session(conf):
        return SimpleNamespace(
            conf=conf, sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=str)
        )

    assert (
        get_checkpoint_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_cluster_session({}))
