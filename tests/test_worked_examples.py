"""Test the main analyses on small synthetic datasets against hand-calculated results."""

from datetime import datetime, timedelta

from shelfwatch.defaults import LOAD_TIME
from shelfwatch.plans.history import demand
from shelfwatch.plans.intake.pages import extract_strikethrough_prices
from shelfwatch.plans.market import availability, bands, comparisons, shares
from shelfwatch.plans.market.queries import keyword_concentration, nearest_price_rival
from shelfwatch.plans.matching.brands import infer_brands_from_names
from shelfwatch.plans.quality.drift import verify_advertised_reductions
from tests.compare import assert_same_rows
from tests.made_up import BASE_DATE, card, make_df, page, write_table


def day(number):
    return BASE_DATE + timedelta(days=number - 1)


def catalog(data_dir, products, brands=("Acme", "Bob", "Cleo")):
    """Write a catalog in which each product has its own SKU ID, price row and rating row, and return its path."""
    rows = [
        {"fk_sku_id": id_, "sku_id": f"c{id_}"} | product
        for id_, product in enumerate(products, 1)
    ]
    write_table(
        data_dir / "brands.parquet", "brands", [{"brand": brand} for brand in brands]
    )
    for name in shares.REPORT_TABLES:
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def compute_band_stats(spark, listed_prices):
    listings_df = make_df(
        spark,
        "listings",
        *({"price": price, "sku_id": str(n)} for n, price in enumerate(listed_prices)),
    )
    columns = (
        "price",
        "quartile",
        "price_range",
        "total_products_in_range",
        "average_price_in_range",
    )
    return bands.compute_listing_bands(listings_df).select(*columns)


def test_remainder_rows_are_assigned_to_lowest_price_bands(spark):
    assert_same_rows(
        compute_band_stats(spark, [60, 10, 50, 20, 40, 30]),
        [
            (10, 1, "10 - 20", 2, 15.0),
            (20, 1, "10 - 20", 2, 15.0),
            (30, 2, "30 - 40", 2, 35.0),
            (40, 2, "30 - 40", 2, 35.0),
            (50, 3, "50 - 50", 1, 50.0),
            (60, 4, "60 - 60", 1, 60.0),
        ],
    )


def test_bands_with_same_range_share_average_price(spark):
    offers = [("a", 10), ("a", 10), ("b", 40), ("b", 40), ("c", 10)]
    listings_df = make_df(
        spark,
        "listings",
        *({"product": name, "price": price} for name, price in offers),
    )
    bands_df = bands.compute_listing_bands(listings_df)
    stats_df = bands_df.select(
        "quartile", "price_range", "total_products_in_range", "average_price_in_range"
    ).distinct()
    assert_same_rows(stats_df, [(1, "10 - 40", 3, 22.0), (2, "10 - 40", 2, 22.0)])


def test_market_shares_handle_ties_zero_revenue_and_large_revenue(spark):
    products = [
        {"sku_id": "A", "product": "old", "price": 100, "ratings": 9},
        {
            "sku_id": "A",
            "product": "new z",
            "price": 100,
            "ratings": 7,
            "created": day(2),
        },
        {
            "sku_id": "A",
            "product": "new a",
            "price": 100,
            "ratings": 3,
            "created": day(2),
        },
        {"sku_id": "B", "product": "b", "price": 50, "ratings": 2},
        {"sku_id": "C", "product": "c", "price": 80, "keyword": "riz"},
        {
            "sku_id": "D",
            "product": "d",
            "price": 100_000,
            "ratings": 70_000,
            "keyword": "vin",
        },
    ]
    rows = [product | {"fk_sku_id": id_} for id_, product in enumerate(products, 1)]
    report_df = shares.build_share_report(
        *(make_df(spark, name, *rows) for name in shares.REPORT_TABLES), LOAD_TIME
    )
    assert_same_rows(
        report_df,
        [
            ("thé", "A", "new a", 3, 100, 300, 400, 75.0, LOAD_TIME),
            ("thé", "B", "b", 2, 50, 100, 400, 25.0, LOAD_TIME),
            ("riz", "C", "c", 0, 80, 0, 0, None, LOAD_TIME),
            (
                "vin",
                "D",
                "d",
                70_000,
                100_000,
                7_000_000_000,
                7_000_000_000,
                100.0,
                LOAD_TIME,
            ),
        ],
    )


def test_share_changes_sum_shares_per_sku(spark):
    previous_df, current_df = (
        make_df(
            spark,
            "market_share",
            *({"sku_id": sku_id, "proportion": share} for sku_id, share in report),
        )
        for report in (
            [("A", 30.0), ("A", 10.0), ("B", 60.0)],
            [("A", 25.0), ("C", 75.0)],
        )
    )
    assert_same_rows(
        shares.compute_share_changes(previous_df, current_df).drop("keyword"),
        [
            ("A", False, 40.0, 25.0, -15.0),
            ("B", False, 60.0, 0.0, -60.0),
            ("C", True, 0.0, 75.0, 75.0),
        ],
    )


def test_keyword_concentration_with_two_brands(spark, tmp_path):
    data_dir = catalog(
        tmp_path, [{"ratings": 2}, {"ratings": 1}, {"ratings": 1, "fk_brand_id": 2}]
    )
    assert_same_rows(
        keyword_concentration(spark, data_dir),
        [("thé", 2, 400, "Acme", 100.0, 6_250.0, 2)],
    )


def test_nearest_price_rival_has_different_brand(spark, tmp_path):
    offers = [(1, 100), (1, 101), (2, 90), (3, 110)]
    products = [{"fk_brand_id": brand_id, "price": price} for brand_id, price in offers]
    data_dir = catalog(tmp_path, [*products, {"keyword": "vin"}])
    assert_same_rows(
        nearest_price_rival(spark, data_dir).select("id", "rival_id", "price_gap"),
        [(1, 3, -10), (2, 4, 9), (3, 1, 10), (4, 2, -9), (5, None, None)],
    )


def test_lift_compares_promotion_days_with_baseline_rate(spark):
    series = [
        (1, 100, 0),
        (5, 80, 4),
        (6, 80, None),
        (7, 100, 10),
        (9, 100, 12),
        (10, 100, 0),
    ]
    rows = (
        {"created": day(n), "historical_price": price, "historical_ratings": count}
        for n, price, count in series
    )
    lift_df = demand.lift_by_keyword(
        make_df(spark, "skus", {}), make_df(spark, "sku_history", *rows)
    )
    assert_same_rows(lift_df, [("thé", 1, 2.0, 6, 2.0, 3.0)])


def test_revenue_bridge_components_sum_to_total_change(spark):
    observations = [(1, 1, 100, 10), (1, 32, 110, 12), (2, 1, 50, 4), (3, 32, 30, 5)]
    columns = ("fk_sku_id", "created", "historical_price", "historical_ratings")
    rows = (
        dict(zip(columns, (id_, day(n), *values), strict=True))
        for id_, n, *values in observations
    )
    bridge_df = demand.revenue_bridge(
        make_df(spark, "skus", {}, {}, {}), make_df(spark, "sku_history", *rows)
    )
    assert bridge_df.collect() == [
        ("thé", "2025_02", 1_200, 1_470, 100, 220, 150, -200)
    ]


def test_stockouts_count_only_scrapes_of_same_keyword_and_brand(spark):
    observations = [
        ("A", 1, 100),
        ("A", 1, 120),
        ("A", 9, 90),
        ("B", 2, 5),
        ("B", 4, 6),
        ("C", 9, 7),
    ]
    rows = [
        {"sku_id": sku_id, "created": day(n), "price": price}
        for sku_id, n, price in observations
    ]
    stockouts_df = availability.find_stockouts(
        make_df(spark, "listings", *rows, {"brand": "Other", "created": day(3)})
    )
    assert_same_rows(
        stockouts_df.drop("keyword", "brand"),
        [
            ("A", day(2), 2, day(1), 120, day(9), 90),
            ("B", day(9), 1, day(4), 6, None, None),
        ],
    )


def test_advertised_reduction_verdicts_are_unchanged_after_pages_are_loaded(spark):
    def make_discounted_card(sku_id, price, old_price):
        strikethrough_html = f'<div class="product-price__amount product-price__amount--old"><p>{old_price}</p></div>'
        return card(sku_id, price=str(price), extra=strikethrough_html)

    first_page = page(
        make_discounted_card("A", 80, 100),
        card("B", price="80"),
        make_discounted_card("C", 100, 120),
        make_discounted_card("D", 10, 20),
    )
    page_rows = [
        {"run_time": day(5), "html": first_page},
        {"run_time": day(6), "html": page(make_discounted_card("B", 80, 150))},
    ]
    pages_df = make_df(spark, "result_pages", *page_rows)
    history_before = [{"sku_id": sku_id} for sku_id in "ABC"] + [
        {"created": day(9), "historical_price": 1}
    ]
    loaded_prices = [
        ("A", 5, 80),
        ("B", 5, 80),
        ("C", 5, 100),
        ("D", 5, 10),
        ("B", 6, 80),
    ]
    history_after = history_before + [
        {"sku_id": sku_id, "created": day(n), "historical_price": price}
        for sku_id, n, price in loaded_prices
    ]
    for history in (history_before, history_after):
        verdicts_df = verify_advertised_reductions(
            extract_strikethrough_prices(pages_df),
            make_df(spark, "sku_history", *history),
            pages_df.select("run_time"),
        )
        assert_same_rows(
            verdicts_df.select("sku_id", "history_price", "verdict"),
            [
                ("A", 100, "real"),
                ("B", 100, "overstated"),
                ("C", 100, "no_reduction"),
                ("D", None, "unknown"),
            ],
        )


def test_pack_size_changes_are_detected_only_in_newer_listings(spark):
    stored_values = {
        "base_size": "500 g",
        "created": datetime(2025, 3, 20),
        "price": 1_500,
    }
    rows = [
        stored_values | {"sku_id": sku_id, "fk_sku_id": id_}
        for id_, sku_id in enumerate(["shrank", "late", "euros"], 1)
    ]
    base_listing = {
        "base_size": "0,4 kg",
        "created": datetime(2025, 4, 1),
        "price": 1_500,
    }
    listings_df = make_df(
        spark,
        "listings",
        base_listing | {"sku_id": "shrank"},
        base_listing | {"sku_id": "late", "created": datetime(2025, 3, 1)},
        base_listing | {"sku_id": "euros", "price": 15},
    )
    changes_df = comparisons.find_pack_size_changes(
        listings_df, make_df(spark, "skus", *rows), make_df(spark, "sku_prices", *rows)
    )
    assert_same_rows(
        changes_df.select(
            "sku_id",
            "quantity_change_percent",
            "unit_price_change_percent",
            "price_units_differ",
        ),
        [("shrank", -20.0, 25.0, False), ("euros", -20.0, None, True)],
    )


def test_brand_inference_ignores_case_and_accents(spark):
    brand_names = ["Côte d'Or", "COTE", "côte", "Not Found", "---", "ﬁn²", "not found"]
    products = [
        ("Chocolat COTE D’OR noir", 3),
        ("Vin de la côte", 4),
        ("Cote", 99),
        ("Café FIN2", 1),
        ("Coteau --- d'Or", 5),
        ("", 1),
        ("Not Found", 4),
    ]
    skus_df = make_df(
        spark,
        "skus",
        *({"product": name, "fk_brand_id": brand_id} for name, brand_id in products),
    )
    assert_same_rows(
        infer_brands_from_names(
            make_df(spark, "brands", *({"brand": name} for name in brand_names)),
            skus_df,
        ),
        [
            (1, "côte", 1, "Côte d'Or", "confirmed"),
            (2, "Not Found", 2, "COTE", "found"),
            (3, "Not Found", 2, "COTE", "found"),
            (4, "Côte d'Or", 6, "ﬁn²", "conflict"),
            (5, "---", None, None, "unnamed"),
            (6, "Côte d'Or", None, None, "unnamed"),
            (7, "Not Found", 7, "not found", "found"),
        ],
    )
