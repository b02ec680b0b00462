"""Tests for queries not expressible in SQL, checked against brute-force references or error bounds."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter

from shelfwatch.plans.history import queries as history
from shelfwatch.plans.history.price_levels import fit_weekly_fixed_effects
from shelfwatch.plans.intake.listings import to_listings
from shelfwatch.plans.market import queries as market
from shelfwatch.plans.matching import queries as matching
from shelfwatch.plans.quality import queries as quality
from shelfwatch.plans.quality.profile import sample_for_audit, find_frequent_values
from shelfwatch.sources.store import Store
from shelfwatch.specs import load_spec_sql
from tests import brute_force
from tests.brute_force import group_by
from tests.compare import assert_same_rows, sql_rows
from tests.made_up import BASE_DATE, make_df

HISTORY_FROM_CLAUSE = "FROM sku_history h JOIN skus ON skus.id = fk_sku_id"


def test_relisted_sku_groups_match_brute_force(spark, data_dir):
    skus = sql_rows(data_dir, "SELECT id, sku_id, url, img_url, created FROM skus")
    edges = [
        (matching_rows[0][0], row[0])
        for column in (1, 2, 3)
        for value, matching_rows in group_by(
            skus, lambda row, column=column: row[column]
        ).items()
        if value and not (column == 3 and value.endswith("/placeholder.png"))
        for row in matching_rows
    ]
    component_ids = brute_force.connected_components([row[0] for row in skus], edges)
    expected = [
        (*row[:2], group_id, len(group), min(member[4] for member in group))
        for group_id, group in group_by(skus, lambda row: component_ids[row[0]]).items()
        for row in group
    ]
    assert_same_rows(matching.relisted_sku_groups(spark, data_dir), expected)


def test_product_name_clusters_match_brute_force(spark, data_dir):
    skus = sql_rows(
        data_dir,
        f"SELECT id, product, price FROM ({load_spec_sql('current_products')})",
    )
    token_sets = {
        id_: set(re.findall(r"\S+", name.lower(), re.ASCII)) for id_, name, _ in skus
    }
    component_ids = brute_force.connected_components(
        token_sets, [pair[:2] for pair in brute_force.similar_pairs(token_sets)]
    )
    expected = []
    for cluster_id, cluster in group_by(
        skus, lambda row: component_ids[row[0]]
    ).items():
        prices = [row[2] for row in cluster if row[2] is not None]
        price_range = min(prices, default=None), max(prices, default=None)
        expected += [
            (row[0], cluster_id, len(cluster), *price_range) for row in cluster
        ]
    assert_same_rows(matching.product_name_clusters(spark, data_dir), expected)


def test_price_tiers_match_brute_force(spark, data_dir):
    prices_sql = f"SELECT keyword, list(price) FROM ({load_spec_sql('current_products')}) WHERE price IS NOT NULL GROUP BY 1"
    expected = [
        (keyword, *tier)
        for keyword, prices in sql_rows(data_dir, prices_sql)
        for tier in brute_force.price_tiers(prices)
    ]
    assert_same_rows(market.keyword_price_tiers(spark, data_dir), expected)


def test_weekly_index_matches_brute_force(spark, data_dir):
    weekly_sql = f"""
        SELECT keyword, fk_sku_id, date_trunc('week', h.created)::DATE, arg_max(historical_price, (h.created, h.id))
        {HISTORY_FROM_CLAUSE} WHERE historical_price > 0 GROUP BY ALL"""
    expected = [
        (keyword, *week)
        for keyword, rows in group_by(
            sql_rows(data_dir, weekly_sql), lambda row: row[0]
        ).items()
        for week in brute_force.weekly_index([row[1:] for row in rows])
    ]
    assert_same_rows(history.weekly_fixed_effects_index(spark, data_dir), expected)


def test_index_is_null_for_week_disconnected_from_base_week(spark):
    observations = [
        (1, 1, 100),
        (1, 15, 110),
        (2, 8, 500),
        (3, 15, 10),
        (3, 22, 20),
        (4, 1, 7),
    ]
    rows = [
        {
            "fk_sku_id": id_,
            "created": BASE_DATE.replace(day=day),
            "historical_price": price,
        }
        for id_, day, price in observations
    ]
    skus_df = make_df(spark, "skus", {}, {}, {}, {"keyword": "vin"})
    index_df = fit_weekly_fixed_effects(
        skus_df, make_df(spark, "sku_history", *rows)
    ).orderBy("keyword", "week_start")
    assert [
        row.price_index and round(row.price_index, 9) for row in index_df.collect()
    ] == [100, None, 110, 220, 100]


def test_approx_distinct_skus_within_error_bound(spark, data_dir):
    exact_sql = f"""
        SELECT keyword, coalesce(strftime(h.created, '%Y_%m'), 'all'), count(*), count(DISTINCT h.sku_id)
        {HISTORY_FROM_CLAUSE} GROUP BY keyword, ROLLUP (strftime(h.created, '%Y_%m'))"""
    exact_counts = {row[:3]: row[3] for row in sql_rows(data_dir, exact_sql)}
    estimates = {
        row[:3]: row[3]
        for row in history.approx_distinct_skus(spark, data_dir).collect()
    }
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[key] - count) <= max(2, 0.05 * count)
        for key, count in exact_counts.items()
    )


def test_approx_quartiles_within_rank_error_bound(spark, data_dir):
    prices = dict(
        sql_rows(
            data_dir,
            f"SELECT keyword, list_sort(list(historical_price)) {HISTORY_FROM_CLAUSE} GROUP BY 1",
        )
    )
    estimates = history.approx_price_quartiles(spark, data_dir).collect()
    assert {row.keyword: row.row_count for row in estimates} == {
        keyword: len(values) for keyword, values in prices.items()
    }
    for keyword, count, *quartiles in estimates:
        for quantile, price in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            min_rank = bisect_left(prices[keyword], price) + 1
            max_rank = bisect_right(prices[keyword], price)
            assert min_rank <= max_rank and min_rank - (
                0.01 * count + 1
            ) <= quantile * count <= max_rank + (0.01 * count + 1)


def test_frequent_values_threshold_is_inclusive(spark):
    sku_id_expr = "CASE WHEN id < 500 THEN 'enough' WHEN id < 999 THEN 'one short' WHEN id < 40000 THEN string(id) END"
    records_df = spark.range(50_000).selectExpr(f"{sku_id_expr} AS sku_id")
    assert find_frequent_values(records_df, ["sku_id"]).collect() == [
        ("sku_id", "enough", 500)
    ]


def test_audit_sample_has_expected_size_and_is_deterministic_per_seed(spark, data_dir):
    distinct_sql = f"SELECT DISTINCT keyword, sku_id, created, price, url FROM ({load_spec_sql('typed_listings')})"
    population = set(sql_rows(data_dir, distinct_sql))
    sample = quality.listing_audit_sample(spark, data_dir).collect()

    assert len(set(sample)) == len(sample) and {row[:5] for row in sample} <= population
    population_sizes = Counter(row[0] for row in population)
    sample_sizes = Counter((row.keyword, row.population) for row in sample)
    assert sample_sizes == {
        (keyword, size): min(size, 25) for keyword, size in population_sizes.items()
    }
    listings_df = to_listings(Store(spark, data_dir).read("raw_listings"))
    assert_same_rows(
        sample_for_audit(
            listings_df.union(listings_df.filter("price < 200")).repartition(5)
        ),
        sample,
    )
    assert set(sample_for_audit(listings_df, seed=43).collect()) != set(sample)
