"""Tests for suggesting substitutes for stale products. All products are synthetic."""

import random
from datetime import timedelta

import pytest

from shelfwatch.plans.matching import substitutes as search
from shelfwatch.plans.matching.queries import suggest_substitutes
from shelfwatch.plans.matching.substitutes import find_substitutes
from shelfwatch.specs import load_spec_sql
from tests.compare import sql_rows
from tests.made_up import BASE_DATE, make_df


def collect_substitutes(spark, stale_products, candidates, top_n=3):
    """Return the ranked substitutes for each stale product.

    Products are (name, size, price) tuples, optionally followed by extra (column, value) pairs.
    """
    products = [
        {
            "fk_sku_id": id_,
            "sku_id": str(id_),
            "product": name,
            "base_size": size,
            "price": price,
            **dict(extras),
        }
        | {"created": BASE_DATE + timedelta(days=60 * (id_ > len(stale_products)))}
        for id_, (name, size, price, *extras) in enumerate(
            stale_products + candidates, 1
        )
    ]
    input_dfs = [
        make_df(spark, name, *products)
        for name in ("skus", "sku_prices", "sku_ratings", "sku_history")
    ]
    substitutes = find_substitutes(*input_dfs, top_n).orderBy("rank").collect()
    return [
        [row for row in substitutes if row.id == id_]
        for id_ in range(1, len(stale_products) + 1)
    ]


def brute_force_substitutes(product, candidates, top_n):
    """Score all candidates with the same keyword and return the top (index, score) pairs. Sizes must be in grams."""

    def ratio(a, b):
        return min(a, b) / max(a, b) if a and b else 0

    def extract_features(name, size, price, *extras):
        return (
            set((name or "").lower().split()),
            size and int(size.removesuffix(" g")),
            price,
            dict(extras),
        )

    tokens, grams, price, extras = extract_features(*product)
    scores = {}
    for index, candidate in enumerate(candidates):
        other_tokens, other_grams, other_price, other_extras = extract_features(
            *candidate
        )
        if other_extras.get("keyword", "") == extras.get("keyword", ""):
            name_similarity = len(tokens & other_tokens) / (
                len(tokens | other_tokens) or 1
            )
            review_count = other_extras.get("ratings", 0)
            stars = int(other_extras.get("stars", "0/5")[0])
            rating_score = (stars * review_count + 35) / (review_count + 10) / 5
            score = (
                0.6 * name_similarity
                + 0.15 * ratio(grams, other_grams)
                + 0.15 * ratio(price, other_price)
                + 0.1 * rating_score
            )
            scores[index] = round(score, 9)
    return sorted(scores.items(), key=lambda item: -item[1])[:top_n]


def assert_matches_brute_force(spark, stale_products, candidates, top_n=3):
    for product, rows in zip(
        stale_products,
        collect_substitutes(spark, stale_products, candidates, top_n),
        strict=True,
    ):
        expected = brute_force_substitutes(product, candidates, top_n)
        assert [row.substitute_id - len(stale_products) - 1 for row in rows] == [
            index for index, _ in expected
        ]
        assert [row.score for row in rows] == pytest.approx(
            [score for _, score in expected]
        )


def test_same_name_candidates_with_equal_or_higher_prices_are_all_considered(spark):
    unrated = ("ratings", 0)
    candidates = [("Riz long", "500 g", 300, unrated)] * 4 + [
        ("Sel fin", "100 g", 900, unrated)
    ]
    candidates += [
        ("Thé vert", "50 g", price, unrated) for price in (240, 230, 220, 210)
    ]
    assert_matches_brute_force(
        spark, [("Riz long", "500 g", 300), ("Thé vert", "50 g", 200)], candidates
    )


@pytest.mark.parametrize("places", [3, 12])
def test_substitutes_match_brute_force(spark, as_if_large, places):
    rng = random.Random(9)
    vocabulary = [f"w{n}" for n in range(8)]

    def make_product():
        name = " ".join(rng.sample(vocabulary, rng.randint(0, 4))) or rng.choice(
            ["", None]
        )
        rating = ("ratings", rng.choice([0, 0, 4, 900])), (
            "stars",
            rng.choice(["1/5", "5/5"]),
        )
        keyword = "keyword", rng.choice(["a", "a", "b", None])
        return (
            name,
            rng.choice(["100 g", "250 g", None]),
            rng.choice([100, 100, 120, 900]),
            keyword,
            *rating,
        )

    stale_products = [make_product() for _ in range(40)]
    stale_products += [
        ("unheard of", "100 g", 100, ("keyword", "a")),
        ("w1 w2", None, None, ("keyword", "a")),
    ]
    stale_products += [
        ("w1", "100 g", 100, ("keyword", keyword))
        for keyword in ("one offer", "no offer")
    ]
    candidates = [make_product() for _ in range(200)] + [
        ("w2", None, 900, ("keyword", "one offer"), ("ratings", 0))
    ]
    assert_matches_brute_force(spark, stale_products, candidates, places)


@pytest.mark.parametrize("crowd", [10, 40])
def test_materialized_pair_count_scales_only_with_stale_products(
    spark, monkeypatch, crowd
):
    pair_counts, original_scored = [], search._scored

    def spy_on_scored(pairs_df):
        pair_counts.append(pairs_df.count())
        return original_scored(pairs_df)

    monkeypatch.setattr(search, "_scored", spy_on_scored)
    rice = ("Riz long", "500 g", 300, ("ratings", 0))
    assert_matches_brute_force(spark, [rice] * crowd, [rice] * 5 * crowd)
    assert sum(pair_counts) == 3 * crowd


def test_large_keyword_group_is_tiled_without_dropping_candidates(
    spark, as_if_large, monkeypatch
):
    rng = random.Random(4)
    vocabulary = [f"w{n}" for n in range(6)]
    tile_sizes, original_tiles = [], search._tiles

    def spy_on_tiles(products_df):
        tile_sizes.extend(
            row["count"] for row in original_tiles(products_df).count().collect()
        )
        return original_tiles(products_df)

    def make_product():
        name = " ".join(
            [*rng.sample(vocabulary, rng.randint(0, 3)), f"model{rng.randrange(150)}"]
        )
        return (
            name,
            rng.choice(["100 g", "250 g", None]),
            rng.choice([100, 120, 900]),
            ("ratings", 0),
        )

    monkeypatch.setattr(search, "BLOCK_CHARS", 6_000)
    monkeypatch.setattr(search, "_STALE_PER_BATCH", 7)
    monkeypatch.setattr(search, "_tiles", spy_on_tiles)
    assert_matches_brute_force(
        spark,
        [make_product() for _ in range(120)],
        [make_product() for _ in range(350)],
    )
    assert len(tile_sizes) == 2 * 5 and max(tile_sizes) < 170


def test_rounded_score_ties_are_broken_by_id(spark):
    candidates = [
        ("Riz long", "500 g", price, ("ratings", 0)) for price in range(400, 406)
    ]
    (substitutes,) = collect_substitutes(
        spark, [("Riz long", "500 g", 2_000_000_000)], candidates
    )
    assert [row.substitute_price for row in substitutes] == [400, 401, 402]


def test_names_sharing_hundreds_of_tokens_are_compared_in_full(spark):
    def make_name(token_count):
        return " ".join(f"w{n}" for n in range(token_count))

    candidates = [
        (make_name(token_count), "500 g", 300, ("ratings", 0))
        for token_count in (100, 200, 255, 256, 290)
    ]
    assert_matches_brute_force(spark, [(make_name(300), "500 g", 300)], candidates)


def test_near_duplicate_name_ranks_first_regardless_of_token_order(spark, as_if_large):
    stale_products = [
        ("Bio chocolat noir intense 70%", "100 g", 200),
        ("70% intense Bio noir chocolat", "100 g", 200),
    ]
    # For each token, add distractors with the same size, a closer price and a better rating than the expected match.
    high_rating = (("ratings", 500), ("stars", "5/5"))
    distractors = [
        (f"{token} x{price} y z", "100 g", price, *high_rating)
        for token in stale_products[0][0].split()
        for price in (200, 201)
    ]
    candidates = [
        ("Bio poudre cacao petit dej", "1 kg", 900),
        ("Chocolat noir intense 70%", "100 g", 210),
        *distractors,
    ]

    for best, *others in collect_substitutes(spark, stale_products, candidates):
        assert (
            best.substitute_product == "Chocolat noir intense 70%" and len(others) == 2
        )
        assert best.score == pytest.approx(
            0.6 * 4 / 5 + 0.15 + 0.15 * 200 / 210 + 0.1 * 3.5 / 5
        )


def test_same_name_candidates_are_ranked_by_size_price_and_rating(spark):
    candidates = [
        ("Riz long", "5 kg", 300),
        ("Riz long", "1000 g", 330),
        ("Riz long", "1 kg", 340, ("ratings", 90), ("stars", "5/5")),
        ("Riz long", "1 kg", 300, ("keyword", "another keyword")),
    ]
    (substitutes,) = collect_substitutes(spark, [("Riz long", "1 kg", 300)], candidates)
    assert [row.substitute_price for row in substitutes] == [340, 330, 300]
    assert [row.size_similarity for row in substitutes] == [1, 1, 0.2]


def test_name_differing_by_one_token_ranks_first_among_many_candidates(spark):
    rng = random.Random(6)
    vocabulary = [f"w{n}" for n in range(40)]
    token_lists = [rng.sample(vocabulary, 8) for _ in range(20)]
    near_duplicates = [
        " ".join(rng.sample([*tokens[1:], f"new{index}"], 8))
        for index, tokens in enumerate(token_lists)
    ]
    distractors = [
        (" ".join(rng.sample(vocabulary, 4)), "1 kg", rng.randint(400, 600))
        for _ in range(400)
    ]
    stale_products = [(" ".join(tokens), "1 kg", 500) for tokens in token_lists]
    substitutes = collect_substitutes(
        spark,
        stale_products,
        [(name, "1 kg", 700) for name in near_duplicates] + distractors,
    )
    assert [rows[0].substitute_product for rows in substitutes] == near_duplicates


def test_every_stale_sample_product_has_active_substitute(spark, sample_dir):
    stale_ids = {row[0] for row in sql_rows(sample_dir, load_spec_sql("stale_skus"))}
    substitutes = suggest_substitutes(spark, sample_dir).collect()
    assert {row.id for row in substitutes} == stale_ids
    assert not stale_ids & {row.substitute_id for row in substitutes}
