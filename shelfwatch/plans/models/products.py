"""Predict a product's category and fair price from its listing attributes.

Products whose id is divisible by five are held out of training and marked ``is_test``. Both models are tables with
one row per feature, such as a word or a brand. All training rows and features are used, and none are collected to
the driver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.listing_text import pack_size, size_label
from shelfwatch.functions.names import words
from shelfwatch.operators.groups import skew_safe_join, with_group_aggregates
from shelfwatch.operators.medians import medians
from shelfwatch.plans.catalog.current import current_prices
from shelfwatch.sources.scratch import materialize

_TEST_SPLIT_CONDITION = "id % 5 = 0"

# Feature groups, in the order in which their price effects are fitted.
_PRICE_STAGES = ("name", "size", "brand", "name")
# Pseudo-count that shrinks each feature's effect toward zero.
_PRIOR_PRODUCTS = 1.0
# A price further than this from its keyword's median, on a natural log scale, is probably a parsing error.
_MAX_LOG_RESIDUAL = 2.0


def predict_keywords(skus: DataFrame) -> DataFrame:
    """Return each product's stored keyword and the one predicted by a weighted vote of its name and size features.

    Each feature votes for the keyword whose error probability it reduces by the largest factor, and factors for the
    same keyword are multiplied. Products with no features seen in training get the most frequent keyword.
    """
    examples = skus.select(
        "id",
        "keyword",
        F.expr(_TEST_SPLIT_CONDITION).alias("is_test"),
        _extract_category_features().alias("traits"),
    )
    examples = materialize(examples)
    training = examples.filter("NOT is_test")
    priors = materialize(
        training.groupBy("keyword").agg(
            (F.count("*") / max(training.count(), 1)).alias("share")
        )
    )
    cooccurrences = (
        training.select("keyword", F.explode("traits").alias("trait"))
        .groupBy("trait", "keyword")
        .count()
    )
    cooccurrences = with_group_aggregates(
        cooccurrences, ["trait"], spread_by=["keyword"], seen=F.sum("count")
    )

    # The error probability drops from 1 - share to (seen - count + 1 - share) / (seen + 1).
    # Integer weights keep the sums deterministic regardless of row order.
    weight_sql = "bigint(1e9 * ln(try_divide((1 - share) * (seen + 1), seen - count + 1 - share))) AS weight"
    votes = (
        skew_safe_join(cooccurrences, priors, ["keyword"], spread_by=["trait"])
        .groupBy("trait")
        .agg(F.expr(f"max(struct({weight_sql}, keyword AS voted)) AS vote"))
        .select("trait", "vote.*")
    )
    top_keywords = (
        skew_safe_join(
            examples.select("id", F.explode("traits").alias("trait")),
            votes,
            ["trait"],
            ["id"],
            how="inner",
        )
        .groupBy("id", "voted")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("id")
        .agg(F.expr("max(struct(weight, voted)).voted AS voted"))
    )
    most_frequent_keyword = priors.selectExpr(
        "max(struct(share, keyword)).keyword"
    ).scalar()
    predicted = F.coalesce("voted", most_frequent_keyword).alias("predicted_keyword")
    return examples.join(top_keywords, "id", "left").select(
        "id", "keyword", "is_test", predicted
    )


def predict_prices(skus: DataFrame, prices: DataFrame) -> DataFrame:
    """Predict a fair price from keyword, name, size and brand for each product with a positive price.

    The baseline is the keyword's median training price. Word, size and brand effects are then fitted stagewise, as
    smoothed means of the remaining log residual.
    """
    products = materialize(
        skus.join(current_prices(prices).filter("price > 0"), "id").select(
            *("id", "price", F.expr(_TEST_SPLIT_CONDITION).alias("is_test"), "keyword"),
            _extract_name_features().alias("name"),
            F.array(F.concat_ws(" ", "keyword", size_label("base_size"))).alias("size"),
            F.array(F.col("fk_brand_id").cast("string")).alias("brand"),
        )
    )
    training = products.filter("NOT is_test")
    keyword_medians = materialize(medians(training, ["keyword"], "price"))
    geometric_mean = training.selectExpr("exp(avg(ln(price)))").scalar()
    fitted = (
        skew_safe_join(products, keyword_medians, ["keyword"], spread_by=["id"])
        .withColumn("median", F.coalesce("median", geometric_mean))
        .withColumns(
            {"gap": _clamp(F.expr("ln(price / median)")), "explained": F.lit(0.0)}
        )
    )
    for feature_col in _PRICE_STAGES:
        fitted = _add_feature_effects(materialize(fitted), feature_col)
    fair_price = F.col("median") * F.exp(_clamp(F.col("explained")))
    return fitted.select("id", "price", "is_test", fair_price.alias("predicted_price"))


def _add_feature_effects(products: DataFrame, feature_col: str) -> DataFrame:
    """Add the weighted mean effect of the features in ``feature_col`` to ``explained``, favoring low-variance ones."""
    residuals = products.selectExpr(
        "id", "is_test", "gap - explained AS rest", f"explode({feature_col}) AS trait"
    )
    effect = F.sum("rest") / (F.count("*") + _PRIOR_PRODUCTS)
    variance = (F.var_pop("rest") * F.count("*") + _PRIOR_PRODUCTS) / F.count("*")
    effects = (
        residuals.filter("NOT is_test")
        .groupBy("trait")
        .agg(effect.alias("effect"), (variance**-2).alias("weight"))
    )
    adjustments = (
        skew_safe_join(residuals, effects, ["trait"], spread_by=["id"], how="inner")
        .groupBy("id")
        .agg(F.expr("sum(effect * weight) / sum(weight) AS step"))
    )
    adjusted = products.join(adjustments, "id", "left").withColumn(
        "explained", F.expr("explained + coalesce(step, 0)")
    )
    return adjusted.drop("step")


def _extract_name_features() -> Column:
    """Extract the name's words, its one- and two-word prefixes (which indicate the product type) and the full name."""
    tokens = words("product")
    prefixes = [F.slice(tokens, 1, 1), F.slice(tokens, 1, 2), tokens]
    return F.array_union(
        tokens,
        F.array(
            *(
                F.concat(F.lit("starts "), F.array_join(prefix, " "))
                for prefix in prefixes
            )
        ),
    )


def _extract_category_features() -> Column:
    return F.array_append(
        _extract_name_features(),
        F.concat_ws(" ", F.lit("sold by"), pack_size("base_size")["base_unit"]),
    )


def _clamp(log_residual: Column) -> Column:
    return F.greatest(
        F.lit(-_MAX_LOG_RESIDUAL), F.least(F.lit(_MAX_LOG_RESIDUAL), log_residual)
    )
