"""Find substitutes for stale products among those still available (*offers*).

The result is the same as scoring every offer with the same keyword, but pairs that cannot reach the top k are pruned.
Each keyword's stale products and offers are hash-partitioned into blocks of bounded size, and each pair of a stale
block and an offer block forms a *tile*. A tile emits only its top candidates, which are then fully scored and ranked
across tiles.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from shelfwatch.functions.listing_text import pack_size, size_label, star_value
from shelfwatch.functions.names import words
from shelfwatch.operators.groups import skew_safe_join
from shelfwatch.plans.catalog.current import current_prices, current_ratings
from shelfwatch.plans.history.assortment import with_staleness
from shelfwatch.plans.matching.shortlist import (
    SCORE_DIGITS,
    SCORE_WEIGHTS,
    generate_shortlists,
    compute_weighted_score,
)
from shelfwatch.sources.scratch import materialize

# Prior for the Bayesian average of star ratings, so that a single five-star review doesn't dominate.
PRIOR_REVIEWS = 10
PRIOR_STARS = 3.5

# Target block size in characters. A product's size is estimated as its name length plus ``_ROW_CHARS``.
BLOCK_CHARS = 32_000_000
_ROW_CHARS = 64

_STALE_PER_BATCH = 1_000
_OUTPUT_COLUMNS = ("id", "sku_id", "product", "price", "stars")


def find_substitutes(
    skus: DataFrame,
    prices: DataFrame,
    ratings: DataFrame,
    history: DataFrame,
    places: int = 3,
) -> DataFrame:
    """Return each stale product's top ``places`` offers with the same keyword, ranked by ``score`` and then id.

    Names are compared by the Jaccard similarity of their words, and sizes and prices by their min/max ratio.
    A missing name, size or price has zero similarity. See ``SCORE_WEIGHTS`` for how the components are weighted.
    """
    products = materialize(_build_product_features(skus, prices, ratings, history))
    return (
        _scored(_generate_candidate_pairs(products, places))
        .select(
            *("id", "sku_id", "keyword", "product", "price"),
            _rank().alias("rank"),
            *(
                F.col(f"other.{name}").alias(f"substitute_{name}")
                for name in _OUTPUT_COLUMNS
            ),
            *("score", *SCORE_WEIGHTS),
        )
        .filter(F.col("rank") <= places)
    )


def _scored(pairs: DataFrame) -> DataFrame:
    """Add ``score`` and its components, rating the offer in ``other`` as a substitute for each row's product."""
    component_exprs = {
        "name_similarity": """
            try_divide(size(array_intersect(words, other.words)), size(array_union(words, other.words)))""",
        "size_similarity": f"""
            CASE WHEN pack.base_unit = other.pack.base_unit THEN {_min_max_ratio_sql("pack.quantity")}
                 WHEN size = other.size AND size != '' THEN 1
            END""",
        "price_similarity": f"if(price IS NULL, 0, {_min_max_ratio_sql('price')})",
        "merit": "other.merit",
    }
    with_components = pairs.withColumns(
        {name: F.zeroifnull(F.expr(expr)) for name, expr in component_exprs.items()}
    )
    return with_components.withColumn(
        "score", _score(**{name: F.col(name) for name in SCORE_WEIGHTS})
    )


def _score(**components: Column) -> Column:
    return F.round(compute_weighted_score(**components), SCORE_DIGITS)


def _rank() -> Column:
    return F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("score"), "other.id")
    )


def _min_max_ratio_sql(col_name: str) -> str:
    return (
        f"least({col_name}, other.{col_name}) / greatest({col_name}, other.{col_name})"
    )


def _build_product_features(
    skus: DataFrame, prices: DataFrame, ratings: DataFrame, history: DataFrame
) -> DataFrame:
    """Build scoring features for stale and available products. ``merit`` is the smoothed star rating divided by 5."""
    reviews_sql = "if(stars IS NULL, 0, ratings)"
    stars_sql = f"(coalesce(stars, 0) * {reviews_sql} + {PRIOR_STARS * PRIOR_REVIEWS}D) / ({reviews_sql} + {PRIOR_REVIEWS}L)"
    return (
        with_staleness(skus, history)
        .join(current_prices(prices).filter("price > 0"), "id", "left")
        .join(current_ratings(ratings).filter("ratings > 0"), "id", "left")
        .filter("is_stale OR price IS NOT NULL")
        .withColumn("stars", star_value("stars"))
        .select(
            *(*_OUTPUT_COLUMNS, "keyword", "is_stale"),
            F.coalesce(words("product"), F.array()).alias("words"),
            size_label("base_size").alias("size"),
            pack_size("base_size").alias("pack"),
            F.expr(f"{stars_sql} / 5 AS merit"),
        )
    )


def _generate_candidate_pairs(products: DataFrame, places: int) -> DataFrame:
    """Return one row per stale product and offer (``other``) that could rank in its top ``places``."""
    columns = products.columns

    def generate_tile_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches).select(columns)
        (tile,) = (
            tile.sort_by([("is_stale", "ascending"), ("id", "ascending")])
            .combine_chunks()
            .to_batches()
        )
        num_offers = tile["is_stale"].false_count
        shortlist_iter = generate_shortlists(tile, num_offers, places)
        for start in range(num_offers, len(tile), _STALE_PER_BATCH):
            shortlists = list(islice(shortlist_iter, _STALE_PER_BATCH))
            stale = tile.take(
                np.repeat(
                    start + np.arange(len(shortlists)),
                    [len(rows) for rows in shortlists],
                )
            )
            yield stale.append_column(
                "other", tile.take(np.concatenate(shortlists)).to_struct_array()
            )

    return _tiles(products).applyInArrow(
        generate_tile_pairs, products.withColumn("other", F.struct(*columns)).schema
    )


def _tiles(products: DataFrame) -> GroupedData:
    """Group products into tiles of bounded size. Each stale/offer pair within a keyword is in exactly one tile."""

    def count_blocks(condition: str) -> Column:
        return F.expr(
            f"ceil(sum(zeroifnull(length(product)) + {_ROW_CHARS}) FILTER (WHERE {condition}) / {BLOCK_CHARS})"
        )

    def assign_blocks(condition: str, count_col: str) -> Column:
        return F.explode(
            F.expr(
                f"if({condition}, array(pmod(xxhash64(id), {count_col})), sequence(0, {count_col} - 1))"
            )
        )

    # Wrap the keyword in a struct to make the join null-safe.
    with_join_key = products.withColumn("shelf", F.struct("keyword"))
    block_counts = with_join_key.groupBy("shelf").agg(
        count_blocks("is_stale").alias("stale_blocks"),
        count_blocks("NOT is_stale").alias("offer_blocks"),
    )
    return (
        skew_safe_join(
            with_join_key,
            materialize(block_counts.dropna()),
            ["shelf"],
            spread_by=["id"],
            how="inner",
        )
        .withColumn("stale_block", assign_blocks("is_stale", "stale_blocks"))
        .select(
            *products.columns,
            "stale_block",
            assign_blocks("NOT is_stale", "offer_blocks").alias("offer_block"),
        )
        .groupBy("keyword", "stale_block", "offer_block")
    )
