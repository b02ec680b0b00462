"""Explicit schemas for every table the library reads or writes."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()


def _schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# A raw scraped product card; all fields are strings.
RECORD = _schema(
    keyword=TEXT,
    brand=TEXT,
    sku_id=TEXT,
    product=TEXT,
    price=TEXT,
    ratings=TEXT,
    stars=TEXT,
    create_time=TEXT,
    url=TEXT,
    img_url=TEXT,
    base_size=TEXT,
    data_source=TEXT,
)

# Field names in the scraper's maps and JSON objects, in RECORD column order.
RECORD_KEYS = (
    "KeyWord",
    "Brand",
    "SKU_ID",
    "Product",
    "Price",
    "Ratings",
    "Stars",
    "Create",
    "url",
    "img_url",
    "BaseSize",
    "source",
)

# A validated and typed record.
LISTING = _schema(
    keyword=TEXT,
    sku_id=TEXT,
    brand=TEXT,
    product=TEXT,
    price=INT,
    ratings=INT,
    stars=TEXT,
    year_month=TEXT,
    created=TIME,
    url=TEXT,
    img_url=TEXT,
    base_size=TEXT,
    data_source=TEXT,
)

INPUT_TABLES = {
    "raw_listings": _schema(_schema(batch_id=LONG), RECORD),
    "result_pages": _schema(
        page_id=LONG, keyword=TEXT, brand_index=INT, run_time=TIME, html=TEXT
    ),
    "landing_lines": _schema(batch_id=LONG, line_no=LONG, json_text=TEXT),
    "search_keywords": _schema(keyword=TEXT),
}

# In load order: foreign keys reference only tables listed earlier.
CATALOG_TABLES = {
    "brands": _schema(id=LONG, brand=TEXT),
    "skus": _schema(
        id=LONG,
        fk_brand_id=LONG,
        sku_id=TEXT,
        keyword=TEXT,
        product=TEXT,
        url=TEXT,
        img_url=TEXT,
        base_size=TEXT,
        data_source=TEXT,
        created=TIME,
    ),
    "sku_prices": _schema(
        id=LONG, sku_id=TEXT, price=INT, created=TIME, updated=TIME, fk_sku_id=LONG
    ),
    "sku_ratings": _schema(
        id=LONG,
        sku_id=TEXT,
        ratings=INT,
        stars=TEXT,
        created=TIME,
        updated=TIME,
        fk_sku_id=LONG,
    ),
    "sku_history": _schema(
        id=LONG,
        sku_id=TEXT,
        fk_sku_id=LONG,
        historical_price=INT,
        historical_ratings=INT,
        historical_stars=TEXT,
        created=TIME,
    ),
}

# Parent table -> (foreign key column, child tables).
FOREIGN_KEYS = {
    "brands": ("fk_brand_id", ("skus",)),
    "skus": ("fk_sku_id", ("sku_prices", "sku_ratings", "sku_history")),
}

QUARANTINE_TABLES = {
    "rejected_listings": _schema(INPUT_TABLES["raw_listings"], reason=TEXT),
    "rejected_pages": _schema(INPUT_TABLES["result_pages"], reason=TEXT),
    "rejected_cards": _schema(_schema(page_id=LONG, card_no=INT), RECORD, reason=TEXT),
    "rejected_lines": _schema(INPUT_TABLES["landing_lines"], reason=TEXT, file=TEXT),
}

DERIVED_TABLES = {
    "listings": _schema(LISTING, listing_no=LONG),
    "market_share": _schema(
        keyword=TEXT,
        sku_id=TEXT,
        product=TEXT,
        ratings=INT,
        price=INT,
        revenue_index=LONG,
        total_revenue=LONG,
        proportion=DOUBLE,
        created=TIME,
    ),
    "backfilled_prices": _schema(
        sku_id=TEXT, price=INT, created=TIME, updated=TIME, last_batch_id=LONG
    ),
    "merged_skus": _schema(
        removed_id=LONG,
        sku_id=TEXT,
        kept_id=LONG,
        prices_moved=LONG,
        ratings_moved=LONG,
        history_moved=LONG,
    ),
    "price_periods": _schema(
        sku_id=TEXT,
        valid_from=TIME,
        valid_to=TIME,
        last_seen=TIME,
        price=INT,
        observations=LONG,
    ),
}

STREAMED_TABLES = {
    "latest_listings": _schema(
        sku_id=TEXT, created=TIME, price=INT, ratings=INT, stars=TEXT
    ),
    "loaded_lines": _schema(batch_id=LONG, line_no=LONG, sku_id=TEXT),
    "distinct_listings": LISTING,
    "run_yields": _schema(
        keyword=TEXT,
        run_time=TIME,
        page_count=LONG,
        barren_pages=LONG,
        record_count=LONG,
        valid_records=LONG,
        price_sum=LONG,
    ),
    "daily_keyword_stats": _schema(
        keyword=TEXT,
        scrape_date=DATE,
        listing_count=LONG,
        rated_count=LONG,
        min_price=INT,
        max_price=INT,
        mean_price=DOUBLE,
        last_run=TIME,
    ),
    "price_drop_alerts": _schema(
        sku_id=TEXT, created=TIME, price=INT, stored_price=INT, drop_percent=DOUBLE
    ),
    "tracked_prices": _schema(
        sku_id=TEXT,
        price=INT,
        last_seen=TIME,
        previous_price=INT,
        previous_seen=TIME,
        min_price=INT,
        max_price=INT,
        listing_count=LONG,
    ),
    "live_market_share": _schema(
        keyword=TEXT,
        sku_id=TEXT,
        ratings=INT,
        price=INT,
        revenue_index=LONG,
        total_revenue=LONG,
        proportion=DOUBLE,
    ),
}

TABLES = (
    INPUT_TABLES | CATALOG_TABLES | QUARANTINE_TABLES | DERIVED_TABLES | STREAMED_TABLES
)

# Primary key columns (never null) of the tables that support upserts.
ROW_KEYS = {
    "sku_prices": ("id",),
    "sku_ratings": ("id",),
    "latest_listings": ("sku_id",),
    "run_yields": ("keyword", "run_time"),
    "daily_keyword_stats": ("keyword", "scrape_date"),
    "tracked_prices": ("sku_id",),
    "live_market_share": ("keyword", "sku_id"),
}

# Tables partitioned by day.
DAILY_TABLES = ("distinct_listings", "price_drop_alerts")
