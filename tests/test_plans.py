"""Regression tests for the physical plans used at scale, covering intermediate writes and final results."""

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrameWriter

from shelfwatch.defaults import LOAD_TIME
from shelfwatch.plans.catalog.summary import rows_per_code
from shelfwatch.reports import discover_queries
from shelfwatch.sources.store import Store

QUERIES = discover_queries()


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@pytest.fixture
def plan(spark, tiny_dir, as_if_large, monkeypatch):
    """Return a function that captures the physical plans of the named query."""
    plans = []
    original_write = DataFrameWriter.parquet

    def recording_write(writer, *args, **kwargs):
        plans.append(get_query_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def capture_plans(name):
        plans.append(get_query_plan(QUERIES[name](spark, tiny_dir)))
        return "\n".join(plans)

    monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
    return capture_plans


@pytest.mark.parametrize(
    "name", ["typed_listings", "ingest_landing_files", "extract_listing_records"]
)
def test_ingestion_has_no_shuffles_or_python_udfs(plan, name):
    assert not re.search("Exchange|Python|Pandas|InArrow", plan(name))


def test_card_title_search_stops_at_first_match(plan):
    title_pattern = r"(regexp_\w+)\(lambda [\w#]+, <div[^,]*card__title"
    assert set(re.findall(title_pattern, plan("extract_product_cards"))) == {
        "regexp_extract"
    }


def test_page_html_is_not_copied_to_exploded_rows(plan):
    plan_text = plan("extract_listing_records")
    html_col = re.search(r"FileScan parquet .*?(html#\d+)", plan_text)[1]
    (passthrough_cols,) = re.findall(
        r"Generate posexplode\(cards#\d+\), \[(.*?)\]", plan_text
    )
    assert html_col not in passthrough_cols.split(", ")


def test_entity_decoding_only_tokenizes_text_with_ampersand(plan):
    plan_text = plan("extract_product_cards")
    assert (
        len(re.findall(r"CASE WHEN Contains\(lambda [\w#]+, &\)", plan_text))
        == plan_text.count("[^&]+|&")
        > 0
    )


@pytest.mark.parametrize(
    "name", ["top_skus_per_keyword", "listing_audit_sample", "stream_price_tracker"]
)
def test_top_n_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan(name))


def test_id_generation_pushes_down_foreign_key_filter(plan):
    scans = re.findall(r"FileScan parquet \[fk_sku_id#\w+\].*", plan("load_new_skus"))
    assert scans and all(
        re.search(r"PushedFilters: .*GreaterThan\(fk_sku_id", scan) for scan in scans
    )


def test_total_and_updated_prices_are_counted_in_single_scan(spark, tiny_dir):
    tables = {
        name: Store(spark, tiny_dir).read(name)
        for name in ("skus", "sku_prices", "sku_ratings", "sku_history")
    }
    assert get_query_plan(rows_per_code(tables, LOAD_TIME)).count("FileScan") == len(
        tables
    )


def test_unused_columns_are_pruned(plan):
    assert "ReadSchema: struct<price:string>" in plan("price_text_audit")


@pytest.mark.parametrize(
    "name",
    [
        "load_catalog",
        "price_bands",
        "brand_market_share",
        "nearest_price_rival",
        "incoming_price_jumps",
        "stale_skus",
        "keyword_overlap",
        "product_name_clusters",
        "suggest_substitutes",
        "stockout_episodes",
        "infer_product_brands",
    ],
)
def test_no_cross_joins_or_single_partition_bottlenecks(plan, name):
    plan_text = plan(name)
    assert not re.search("CartesianProduct|NestedLoop|BatchEvalPython", plan_text)
    # Only the partial results of a global aggregate (one row per task) may be shuffled to a single partition.
    for child_node in re.findall(r"Exchange SinglePartition.*\n(.*)", plan_text):
        assert re.search(r"Aggregate\(keys?=\[\]", child_node)
