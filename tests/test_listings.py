"""Tests for parsing and validating scraped text. The malformed values are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shelfwatch.functions import listing_text, names
from shelfwatch.plans.intake.admission import RejectedInputError, admit_records
from shelfwatch.plans.intake.listings import get_rejected_records, to_listings
from shelfwatch.sources.inputs import records_from_maps
from tests.made_up import make_df

CONVERSIONS = {
    listing_text.price_digits: {
        "1 234,50 €": 123450,
        "3 €": 3,
        "-3,49\xa0€": 349,
        "2 pour 5,00 €": 2500,
        "0" * 30 + "7": 7,
        "21474836,47": 2147483647,
        "21474836,48": None,
        "３,４９ €": None,
        "": None,
    },
    listing_text.price_cents: {
        "3 €": 300,
        "3,5 €": 350,
        "1 234.56\xa0€": 123456,
        "3,456 €": None,
        "3 €\n": None,
        "3": None,
    },
    listing_text.review_count: {
        "12": 12,
        "+5": 5,
        "-2147483648": -2147483648,
        "2147483648": None,
        " 12": None,
        "12\n": None,
        "1.7": None,
        "": None,
    },
    listing_text.run_time: {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2025-03-30 02:30:00": datetime(2025, 3, 30, 2, 30),
        "2025-02-29 10:00:00": None,
        "2025-01-01 24:00:00": None,
        "2025-01-01 23:59:60": None,
        "0000-01-01 10:00:00": None,
        "2025-1-1 10:00:00": None,
        "2025-01-01T10:00:00": None,
        "2025-01-01 10:00:00\n": None,
    },
    listing_text.star_value: {
        "4,5/5": 4.5,
        "4.25/5": 4.25,
        "5,0/5": 5.0,
        "5,1/5": None,
        "4/5 ": None,
        "4,/5": None,
    },
    listing_text.pack_size: {
        "le lot de 6 x 33 cL": ("l", 1.98),
        "\n 1,5\xa0KG\n": ("kg", 1.5),
        "1,5x200g": ("kg", 1.0),
        "box 250ml": ("l", 0.25),
        "750 g environ": None,
        "0 x 5 g": None,
        "5 mg": None,
    },
    listing_text.size_label: {
        "500g": "0.5 kg",
        "2 x 250 G": "0.5 kg",
        "6 Pièces": "6pièces",
        None: "",
    },
    names.plain_form: {
        "L'Été & Fils ": "letefils",
        "ÉTE": "ete",
        "ﬁn²": "fin2",
        "Œuf": "œuf",
        "- -": "",
    },
    names.words: {
        "Thé\tvert  THÉ\x0bbio,": ["thé", "vert", "bio,"],
        "a\xa0b": ["a\xa0b"],
        " ": [],
    },
}


@pytest.mark.parametrize("convert", CONVERSIONS, ids=lambda func: func.__name__)
def test_text_conversion(spark, convert):
    cases = {None: None} | CONVERSIONS[convert]
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert dict(df.select("text", convert(F.col("text"))).collect()) == cases


def test_reports_first_matching_rejection_reason(spark):
    records = make_df(
        spark,
        "raw_listings",
        {"batch_id": 1, "url": None, "sku_id": None, "price": ""},
        {"batch_id": 2, "price": "", "ratings": "x", "create_time": ""},
        {"batch_id": 3, "ratings": "x", "create_time": ""},
        {"batch_id": 4, "create_time": ""},
        {"batch_id": 5, "sku_id": "", "product": ""},
    )
    reasons = dict(get_rejected_records(records).select("batch_id", "reason").collect())
    assert reasons == {
        1: "missing_sku_id",
        2: "bad_price",
        3: "bad_ratings",
        4: "bad_create_time",
    }
    assert to_listings(records, "batch_id").select(
        "batch_id", "year_month"
    ).collect() == [(5, "2025_04")]


def test_strict_mode_fails_before_writing_listings(spark, store):
    with pytest.raises(RejectedInputError, match="bad_price"):
        admit_records(
            make_df(spark, "raw_listings", {}, {"price": "?"}),
            store,
            "first",
            strict=True,
        )
    assert store.table("listings").read().isEmpty()
    assert (
        admit_records(
            make_df(spark, "raw_listings", {}), store, "second", strict=True
        ).count()
        == 1
    )


def test_creates_records_from_maps(spark):
    (record,) = records_from_maps(
        spark, [{"SKU_ID": "A", "Create": "now", "other": "x"}], batch_id=7
    ).collect()
    assert {name: value for name, value in record.asDict().items() if value} == {
        "batch_id": 7,
        "sku_id": "A",
        "create_time": "now",
    }
