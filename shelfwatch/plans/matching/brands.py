"""Canonicalize brand spellings and infer brands from product names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.defaults import UNKNOWN_BRAND
from shelfwatch.functions.names import plain_form, tokenize_name
from shelfwatch.operators.groups import skew_safe_join, with_group_aggregates
from shelfwatch.plans.catalog.current import with_brand_name
from shelfwatch.sources.scratch import materialize


def group_spelling_variants(brands: DataFrame, skus: DataFrame) -> DataFrame:
    """Map each brand to its canonical row: the lowest id with the same name, ignoring case, accents and punctuation.

    A name with no letters or digits forms its own group.
    """
    product_counts = skus.groupBy(F.col("fk_brand_id").alias("id")).agg(
        F.count("*").alias("products")
    )
    normalized = (
        brands.withColumn("form", plain_form("brand"))
        .withColumn("loner", F.expr("if(form = '', id, 0)"))
        .join(product_counts, "id", "left")
    )
    aggs = {
        "canonical_id": F.min("id"),
        "canonical_brand": F.min_by("brand", "id"),
        "group_size": F.count("*"),
        "group_skus": F.zeroifnull(F.sum("products")),
    }
    return with_group_aggregates(
        normalized, ["form", "loner"], spread_by=["id"], **aggs
    ).select("id", "brand", *aggs)


def infer_brands_from_names(brands: DataFrame, skus: DataFrame) -> DataFrame:
    """Find the longest brand mentioned in each product name and check the stored brand against the mentions.

    ``verdict`` is ``unnamed`` if no brand is mentioned, ``found`` if the stored brand is unknown, ``confirmed`` if
    the stored brand is among those mentioned, and ``conflict`` otherwise. To avoid scanning names once per brand,
    they are split into word n-grams, for each brand length, and joined to the brands.
    """
    tokenized = brands.filter(F.col("brand") != UNKNOWN_BRAND).select(
        "id", "brand", tokenize_name("brand").alias("words")
    )
    tokenized = tokenized.selectExpr(
        "id", "brand", "size(words) AS length", "array_join(words, ' ') AS phrase"
    )
    tokenized = materialize(tokenized.filter("length > 0"))
    best_by_phrase = tokenized.groupBy("phrase").agg(
        F.expr("min(struct(-length AS shortness, id, brand)) AS named")
    )
    stored_brand_phrases = tokenized.selectExpr(
        "id AS fk_brand_id", "phrase AS own_phrase"
    )

    ngrams_sql = "transform(sequence(1, size(words) - length + 1), start -> array_join(slice(words, start, length), ' '))"
    ngrams = (
        skew_safe_join(skus, stored_brand_phrases, ["fk_brand_id"], spread_by=["id"])
        .withColumns(
            {
                "words": tokenize_name("product"),
                "lengths": tokenized.agg(F.collect_set("length")).scalar(),
            }
        )
        .selectExpr(
            "id",
            "own_phrase",
            "words",
            "explode(filter(lengths, length -> length <= size(words))) AS length",
        )
        .selectExpr("id", "own_phrase", f"explode({ngrams_sql}) AS phrase")
    )
    mentions = (
        skew_safe_join(
            ngrams, best_by_phrase, ["phrase"], spread_by=["id"], how="inner"
        )
        .groupBy("id")
        .agg(
            F.min("named").alias("named"),
            F.expr("bool_or(phrase = own_phrase) AS names_own"),
        )
    )
    verdict_sql = f"""
        CASE WHEN named IS NULL THEN 'unnamed'
             WHEN brand = '{UNKNOWN_BRAND}' THEN 'found'
             WHEN names_own THEN 'confirmed'
             ELSE 'conflict'
        END AS verdict"""
    return (
        with_brand_name(skus, brands)
        .join(mentions, "id", "left")
        .selectExpr(
            "id",
            "brand AS stored_brand",
            "named.id AS named_brand_id",
            "named.brand AS named_brand",
            verdict_sql,
        )
    )
